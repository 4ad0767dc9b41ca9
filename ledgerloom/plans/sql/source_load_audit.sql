-- Rows, distinct rows and NULL first-column rows per raw table.
SELECT 'businessunit' AS table_name, (SELECT count(*) FROM businessunit) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM businessunit) x) AS distinct_rows, (SELECT count(*) FROM businessunit WHERE businessunitid IS NULL) AS null_first_column
UNION ALL
SELECT 'title' AS table_name, (SELECT count(*) FROM title) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM title) x) AS distinct_rows, (SELECT count(*) FROM title WHERE titleid IS NULL) AS null_first_column
UNION ALL
SELECT 'client' AS table_name, (SELECT count(*) FROM client) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM client) x) AS distinct_rows, (SELECT count(*) FROM client WHERE clientid IS NULL) AS null_first_column
UNION ALL
SELECT 'consultant' AS table_name, (SELECT count(*) FROM consultant) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM consultant) x) AS distinct_rows, (SELECT count(*) FROM consultant WHERE consultantid IS NULL) AS null_first_column
UNION ALL
SELECT 'consultanttitlehistory' AS table_name, (SELECT count(*) FROM consultanttitlehistory) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM consultanttitlehistory) x) AS distinct_rows, (SELECT count(*) FROM consultanttitlehistory WHERE recordid IS NULL) AS null_first_column
UNION ALL
SELECT 'payroll' AS table_name, (SELECT count(*) FROM payroll) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM payroll) x) AS distinct_rows, (SELECT count(*) FROM payroll WHERE recordid IS NULL) AS null_first_column
UNION ALL
SELECT 'non_billable_hours' AS table_name, (SELECT count(*) FROM non_billable_hours) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM non_billable_hours) x) AS distinct_rows, (SELECT count(*) FROM non_billable_hours WHERE consultantid IS NULL) AS null_first_column
UNION ALL
SELECT 'project' AS table_name, (SELECT count(*) FROM project) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM project) x) AS distinct_rows, (SELECT count(*) FROM project WHERE projectid IS NULL) AS null_first_column
UNION ALL
SELECT 'deliverable' AS table_name, (SELECT count(*) FROM deliverable) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM deliverable) x) AS distinct_rows, (SELECT count(*) FROM deliverable WHERE deliverableid IS NULL) AS null_first_column
UNION ALL
SELECT 'consultantdeliverable' AS table_name, (SELECT count(*) FROM consultantdeliverable) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM consultantdeliverable) x) AS distinct_rows, (SELECT count(*) FROM consultantdeliverable WHERE recordid IS NULL) AS null_first_column
UNION ALL
SELECT 'projectexpense' AS table_name, (SELECT count(*) FROM projectexpense) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM projectexpense) x) AS distinct_rows, (SELECT count(*) FROM projectexpense WHERE recordid IS NULL) AS null_first_column
UNION ALL
SELECT 'projectbillingrate' AS table_name, (SELECT count(*) FROM projectbillingrate) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM projectbillingrate) x) AS distinct_rows, (SELECT count(*) FROM projectbillingrate WHERE projectid IS NULL) AS null_first_column
