-- Values of each raw table's first column held by more than one row.
SELECT 'businessunit' AS table_name, CAST(businessunitid AS VARCHAR) AS value, count(*) AS occurrences FROM businessunit WHERE businessunitid IS NOT NULL GROUP BY businessunitid HAVING count(*) > 1
UNION ALL
SELECT 'title' AS table_name, CAST(titleid AS VARCHAR) AS value, count(*) AS occurrences FROM title WHERE titleid IS NOT NULL GROUP BY titleid HAVING count(*) > 1
UNION ALL
SELECT 'client' AS table_name, CAST(clientid AS VARCHAR) AS value, count(*) AS occurrences FROM client WHERE clientid IS NOT NULL GROUP BY clientid HAVING count(*) > 1
UNION ALL
SELECT 'consultant' AS table_name, CAST(consultantid AS VARCHAR) AS value, count(*) AS occurrences FROM consultant WHERE consultantid IS NOT NULL GROUP BY consultantid HAVING count(*) > 1
UNION ALL
SELECT 'consultanttitlehistory' AS table_name, CAST(recordid AS VARCHAR) AS value, count(*) AS occurrences FROM consultanttitlehistory WHERE recordid IS NOT NULL GROUP BY recordid HAVING count(*) > 1
UNION ALL
SELECT 'payroll' AS table_name, CAST(recordid AS VARCHAR) AS value, count(*) AS occurrences FROM payroll WHERE recordid IS NOT NULL GROUP BY recordid HAVING count(*) > 1
UNION ALL
SELECT 'non_billable_hours' AS table_name, CAST(consultantid AS VARCHAR) AS value, count(*) AS occurrences FROM non_billable_hours WHERE consultantid IS NOT NULL GROUP BY consultantid HAVING count(*) > 1
UNION ALL
SELECT 'project' AS table_name, CAST(projectid AS VARCHAR) AS value, count(*) AS occurrences FROM project WHERE projectid IS NOT NULL GROUP BY projectid HAVING count(*) > 1
UNION ALL
SELECT 'deliverable' AS table_name, CAST(deliverableid AS VARCHAR) AS value, count(*) AS occurrences FROM deliverable WHERE deliverableid IS NOT NULL GROUP BY deliverableid HAVING count(*) > 1
UNION ALL
SELECT 'consultantdeliverable' AS table_name, CAST(recordid AS VARCHAR) AS value, count(*) AS occurrences FROM consultantdeliverable WHERE recordid IS NOT NULL GROUP BY recordid HAVING count(*) > 1
UNION ALL
SELECT 'projectexpense' AS table_name, CAST(recordid AS VARCHAR) AS value, count(*) AS occurrences FROM projectexpense WHERE recordid IS NOT NULL GROUP BY recordid HAVING count(*) > 1
UNION ALL
SELECT 'projectbillingrate' AS table_name, CAST(projectid AS VARCHAR) AS value, count(*) AS occurrences FROM projectbillingrate WHERE projectid IS NOT NULL GROUP BY projectid HAVING count(*) > 1
