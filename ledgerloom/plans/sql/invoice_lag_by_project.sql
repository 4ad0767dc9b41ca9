-- Days from submission to invoice per project.
WITH d AS (
    SELECT deliverableid AS deliverable_id, projectid AS project_id, name AS deliverable_name,
           CASE WHEN regexp_matches(trim(created_at), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(trim(created_at), '%Y-%m-%d %H:%M:%S') WHEN regexp_matches(trim(created_at), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(CAST(try_strptime(trim(created_at), '%Y-%m-%d') AS DATE) AS TIMESTAMP) END AS created_at_ts, price, CASE WHEN regexp_matches(trim(planned_start_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(planned_start_date), 1, 10), '%Y-%m-%d') AS DATE) END AS planned_start_date,
           CASE WHEN regexp_matches(trim(actual_start_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(actual_start_date), 1, 10), '%Y-%m-%d') AS DATE) END AS actual_start_date, planned_hours, CASE WHEN regexp_matches(trim(due_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(due_date), 1, 10), '%Y-%m-%d') AS DATE) END AS due_date,
           status AS deliverable_status, progress AS progress_pct,
           CASE WHEN regexp_matches(trim(submission_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(submission_date), 1, 10), '%Y-%m-%d') AS DATE) END AS submission_date, CASE WHEN regexp_matches(trim(invoiced_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(invoiced_date), 1, 10), '%Y-%m-%d') AS DATE) END AS invoiced_date,
           CASE WHEN regexp_matches(trim(last_update), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(trim(last_update), '%Y-%m-%d %H:%M:%S') WHEN regexp_matches(trim(last_update), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(CAST(try_strptime(trim(last_update), '%Y-%m-%d') AS DATE) AS TIMESTAMP) END AS last_update_ts
    FROM deliverable
)
SELECT project_id, count(*) AS invoiced_deliverables,
       avg(date_diff('day', submission_date, invoiced_date)) AS avg_days_to_invoice,
       max(date_diff('day', submission_date, invoiced_date)) AS max_days_to_invoice
FROM d WHERE submission_date IS NOT NULL AND invoiced_date IS NOT NULL
GROUP BY project_id
