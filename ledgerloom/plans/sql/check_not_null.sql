-- NULL count of every column of every raw table.
SELECT 'businessunit' AS table_name, 'businessunitid' AS column_name, count(*) FILTER (WHERE businessunitid IS NULL) AS null_rows FROM businessunit
UNION ALL
SELECT 'businessunit' AS table_name, 'business_unit_name' AS column_name, count(*) FILTER (WHERE business_unit_name IS NULL) AS null_rows FROM businessunit
UNION ALL
SELECT 'title' AS table_name, 'titleid' AS column_name, count(*) FILTER (WHERE titleid IS NULL) AS null_rows FROM title
UNION ALL
SELECT 'title' AS table_name, 'title_name' AS column_name, count(*) FILTER (WHERE title_name IS NULL) AS null_rows FROM title
UNION ALL
SELECT 'client' AS table_name, 'clientid' AS column_name, count(*) FILTER (WHERE clientid IS NULL) AS null_rows FROM client
UNION ALL
SELECT 'client' AS table_name, 'client_name' AS column_name, count(*) FILTER (WHERE client_name IS NULL) AS null_rows FROM client
UNION ALL
SELECT 'client' AS table_name, 'locationid' AS column_name, count(*) FILTER (WHERE locationid IS NULL) AS null_rows FROM client
UNION ALL
SELECT 'client' AS table_name, 'phone_number' AS column_name, count(*) FILTER (WHERE phone_number IS NULL) AS null_rows FROM client
UNION ALL
SELECT 'client' AS table_name, 'email' AS column_name, count(*) FILTER (WHERE email IS NULL) AS null_rows FROM client
UNION ALL
SELECT 'client' AS table_name, 'last_update' AS column_name, count(*) FILTER (WHERE last_update IS NULL) AS null_rows FROM client
UNION ALL
SELECT 'consultant' AS table_name, 'consultantid' AS column_name, count(*) FILTER (WHERE consultantid IS NULL) AS null_rows FROM consultant
UNION ALL
SELECT 'consultant' AS table_name, 'businessunitid' AS column_name, count(*) FILTER (WHERE businessunitid IS NULL) AS null_rows FROM consultant
UNION ALL
SELECT 'consultant' AS table_name, 'first_name' AS column_name, count(*) FILTER (WHERE first_name IS NULL) AS null_rows FROM consultant
UNION ALL
SELECT 'consultant' AS table_name, 'last_name' AS column_name, count(*) FILTER (WHERE last_name IS NULL) AS null_rows FROM consultant
UNION ALL
SELECT 'consultant' AS table_name, 'email' AS column_name, count(*) FILTER (WHERE email IS NULL) AS null_rows FROM consultant
UNION ALL
SELECT 'consultant' AS table_name, 'contact' AS column_name, count(*) FILTER (WHERE contact IS NULL) AS null_rows FROM consultant
UNION ALL
SELECT 'consultant' AS table_name, 'hire_year' AS column_name, count(*) FILTER (WHERE hire_year IS NULL) AS null_rows FROM consultant
UNION ALL
SELECT 'consultant' AS table_name, 'last_update' AS column_name, count(*) FILTER (WHERE last_update IS NULL) AS null_rows FROM consultant
UNION ALL
SELECT 'consultanttitlehistory' AS table_name, 'recordid' AS column_name, count(*) FILTER (WHERE recordid IS NULL) AS null_rows FROM consultanttitlehistory
UNION ALL
SELECT 'consultanttitlehistory' AS table_name, 'consultantid' AS column_name, count(*) FILTER (WHERE consultantid IS NULL) AS null_rows FROM consultanttitlehistory
UNION ALL
SELECT 'consultanttitlehistory' AS table_name, 'titleid' AS column_name, count(*) FILTER (WHERE titleid IS NULL) AS null_rows FROM consultanttitlehistory
UNION ALL
SELECT 'consultanttitlehistory' AS table_name, 'start_date' AS column_name, count(*) FILTER (WHERE start_date IS NULL) AS null_rows FROM consultanttitlehistory
UNION ALL
SELECT 'consultanttitlehistory' AS table_name, 'event_type' AS column_name, count(*) FILTER (WHERE event_type IS NULL) AS null_rows FROM consultanttitlehistory
UNION ALL
SELECT 'consultanttitlehistory' AS table_name, 'salary' AS column_name, count(*) FILTER (WHERE salary IS NULL) AS null_rows FROM consultanttitlehistory
UNION ALL
SELECT 'consultanttitlehistory' AS table_name, 'last_update' AS column_name, count(*) FILTER (WHERE last_update IS NULL) AS null_rows FROM consultanttitlehistory
UNION ALL
SELECT 'payroll' AS table_name, 'recordid' AS column_name, count(*) FILTER (WHERE recordid IS NULL) AS null_rows FROM payroll
UNION ALL
SELECT 'payroll' AS table_name, 'consultantid' AS column_name, count(*) FILTER (WHERE consultantid IS NULL) AS null_rows FROM payroll
UNION ALL
SELECT 'payroll' AS table_name, 'amount' AS column_name, count(*) FILTER (WHERE amount IS NULL) AS null_rows FROM payroll
UNION ALL
SELECT 'payroll' AS table_name, 'payment_date' AS column_name, count(*) FILTER (WHERE payment_date IS NULL) AS null_rows FROM payroll
UNION ALL
SELECT 'non_billable_hours' AS table_name, 'consultantid' AS column_name, count(*) FILTER (WHERE consultantid IS NULL) AS null_rows FROM non_billable_hours
UNION ALL
SELECT 'non_billable_hours' AS table_name, 'date' AS column_name, count(*) FILTER (WHERE date IS NULL) AS null_rows FROM non_billable_hours
UNION ALL
SELECT 'non_billable_hours' AS table_name, 'billable_hours' AS column_name, count(*) FILTER (WHERE billable_hours IS NULL) AS null_rows FROM non_billable_hours
UNION ALL
SELECT 'non_billable_hours' AS table_name, 'table_nonbillablehours' AS column_name, count(*) FILTER (WHERE table_nonbillablehours IS NULL) AS null_rows FROM non_billable_hours
UNION ALL
SELECT 'non_billable_hours' AS table_name, 'yearmonth' AS column_name, count(*) FILTER (WHERE yearmonth IS NULL) AS null_rows FROM non_billable_hours
UNION ALL
SELECT 'project' AS table_name, 'projectid' AS column_name, count(*) FILTER (WHERE projectid IS NULL) AS null_rows FROM project
UNION ALL
SELECT 'project' AS table_name, 'created_at' AS column_name, count(*) FILTER (WHERE created_at IS NULL) AS null_rows FROM project
UNION ALL
SELECT 'project' AS table_name, 'clientid' AS column_name, count(*) FILTER (WHERE clientid IS NULL) AS null_rows FROM project
UNION ALL
SELECT 'project' AS table_name, 'unitid' AS column_name, count(*) FILTER (WHERE unitid IS NULL) AS null_rows FROM project
UNION ALL
SELECT 'project' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS null_rows FROM project
UNION ALL
SELECT 'project' AS table_name, 'type' AS column_name, count(*) FILTER (WHERE type IS NULL) AS null_rows FROM project
UNION ALL
SELECT 'project' AS table_name, 'price' AS column_name, count(*) FILTER (WHERE price IS NULL) AS null_rows FROM project
UNION ALL
SELECT 'project' AS table_name, 'estimated_budget' AS column_name, count(*) FILTER (WHERE estimated_budget IS NULL) AS null_rows FROM project
UNION ALL
SELECT 'project' AS table_name, 'planned_hours' AS column_name, count(*) FILTER (WHERE planned_hours IS NULL) AS null_rows FROM project
UNION ALL
SELECT 'project' AS table_name, 'planned_start_date' AS column_name, count(*) FILTER (WHERE planned_start_date IS NULL) AS null_rows FROM project
UNION ALL
SELECT 'project' AS table_name, 'planned_end_date' AS column_name, count(*) FILTER (WHERE planned_end_date IS NULL) AS null_rows FROM project
UNION ALL
SELECT 'project' AS table_name, 'status' AS column_name, count(*) FILTER (WHERE status IS NULL) AS null_rows FROM project
UNION ALL
SELECT 'project' AS table_name, 'actual_start_date' AS column_name, count(*) FILTER (WHERE actual_start_date IS NULL) AS null_rows FROM project
UNION ALL
SELECT 'project' AS table_name, 'actual_end_date' AS column_name, count(*) FILTER (WHERE actual_end_date IS NULL) AS null_rows FROM project
UNION ALL
SELECT 'project' AS table_name, 'progress' AS column_name, count(*) FILTER (WHERE progress IS NULL) AS null_rows FROM project
UNION ALL
SELECT 'project' AS table_name, 'last_update' AS column_name, count(*) FILTER (WHERE last_update IS NULL) AS null_rows FROM project
UNION ALL
SELECT 'deliverable' AS table_name, 'deliverableid' AS column_name, count(*) FILTER (WHERE deliverableid IS NULL) AS null_rows FROM deliverable
UNION ALL
SELECT 'deliverable' AS table_name, 'projectid' AS column_name, count(*) FILTER (WHERE projectid IS NULL) AS null_rows FROM deliverable
UNION ALL
SELECT 'deliverable' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS null_rows FROM deliverable
UNION ALL
SELECT 'deliverable' AS table_name, 'created_at' AS column_name, count(*) FILTER (WHERE created_at IS NULL) AS null_rows FROM deliverable
UNION ALL
SELECT 'deliverable' AS table_name, 'price' AS column_name, count(*) FILTER (WHERE price IS NULL) AS null_rows FROM deliverable
UNION ALL
SELECT 'deliverable' AS table_name, 'planned_start_date' AS column_name, count(*) FILTER (WHERE planned_start_date IS NULL) AS null_rows FROM deliverable
UNION ALL
SELECT 'deliverable' AS table_name, 'actual_start_date' AS column_name, count(*) FILTER (WHERE actual_start_date IS NULL) AS null_rows FROM deliverable
UNION ALL
SELECT 'deliverable' AS table_name, 'planned_hours' AS column_name, count(*) FILTER (WHERE planned_hours IS NULL) AS null_rows FROM deliverable
UNION ALL
SELECT 'deliverable' AS table_name, 'due_date' AS column_name, count(*) FILTER (WHERE due_date IS NULL) AS null_rows FROM deliverable
UNION ALL
SELECT 'deliverable' AS table_name, 'status' AS column_name, count(*) FILTER (WHERE status IS NULL) AS null_rows FROM deliverable
UNION ALL
SELECT 'deliverable' AS table_name, 'progress' AS column_name, count(*) FILTER (WHERE progress IS NULL) AS null_rows FROM deliverable
UNION ALL
SELECT 'deliverable' AS table_name, 'submission_date' AS column_name, count(*) FILTER (WHERE submission_date IS NULL) AS null_rows FROM deliverable
UNION ALL
SELECT 'deliverable' AS table_name, 'invoiced_date' AS column_name, count(*) FILTER (WHERE invoiced_date IS NULL) AS null_rows FROM deliverable
UNION ALL
SELECT 'deliverable' AS table_name, 'last_update' AS column_name, count(*) FILTER (WHERE last_update IS NULL) AS null_rows FROM deliverable
UNION ALL
SELECT 'consultantdeliverable' AS table_name, 'recordid' AS column_name, count(*) FILTER (WHERE recordid IS NULL) AS null_rows FROM consultantdeliverable
UNION ALL
SELECT 'consultantdeliverable' AS table_name, 'consultantid' AS column_name, count(*) FILTER (WHERE consultantid IS NULL) AS null_rows FROM consultantdeliverable
UNION ALL
SELECT 'consultantdeliverable' AS table_name, 'deliverableid' AS column_name, count(*) FILTER (WHERE deliverableid IS NULL) AS null_rows FROM consultantdeliverable
UNION ALL
SELECT 'consultantdeliverable' AS table_name, 'date' AS column_name, count(*) FILTER (WHERE date IS NULL) AS null_rows FROM consultantdeliverable
UNION ALL
SELECT 'consultantdeliverable' AS table_name, 'hours' AS column_name, count(*) FILTER (WHERE hours IS NULL) AS null_rows FROM consultantdeliverable
UNION ALL
SELECT 'consultantdeliverable' AS table_name, 'last_update' AS column_name, count(*) FILTER (WHERE last_update IS NULL) AS null_rows FROM consultantdeliverable
UNION ALL
SELECT 'projectexpense' AS table_name, 'recordid' AS column_name, count(*) FILTER (WHERE recordid IS NULL) AS null_rows FROM projectexpense
UNION ALL
SELECT 'projectexpense' AS table_name, 'projectid' AS column_name, count(*) FILTER (WHERE projectid IS NULL) AS null_rows FROM projectexpense
UNION ALL
SELECT 'projectexpense' AS table_name, 'deliverableid' AS column_name, count(*) FILTER (WHERE deliverableid IS NULL) AS null_rows FROM projectexpense
UNION ALL
SELECT 'projectexpense' AS table_name, 'date' AS column_name, count(*) FILTER (WHERE date IS NULL) AS null_rows FROM projectexpense
UNION ALL
SELECT 'projectexpense' AS table_name, 'amount' AS column_name, count(*) FILTER (WHERE amount IS NULL) AS null_rows FROM projectexpense
UNION ALL
SELECT 'projectexpense' AS table_name, 'description' AS column_name, count(*) FILTER (WHERE description IS NULL) AS null_rows FROM projectexpense
UNION ALL
SELECT 'projectexpense' AS table_name, 'category' AS column_name, count(*) FILTER (WHERE category IS NULL) AS null_rows FROM projectexpense
UNION ALL
SELECT 'projectexpense' AS table_name, 'is_billable' AS column_name, count(*) FILTER (WHERE is_billable IS NULL) AS null_rows FROM projectexpense
UNION ALL
SELECT 'projectbillingrate' AS table_name, 'projectid' AS column_name, count(*) FILTER (WHERE projectid IS NULL) AS null_rows FROM projectbillingrate
UNION ALL
SELECT 'projectbillingrate' AS table_name, 'titleid' AS column_name, count(*) FILTER (WHERE titleid IS NULL) AS null_rows FROM projectbillingrate
UNION ALL
SELECT 'projectbillingrate' AS table_name, 'rate' AS column_name, count(*) FILTER (WHERE rate IS NULL) AS null_rows FROM projectbillingrate
