-- Deliverables pointing at the current project version.
WITH d AS (
    SELECT deliverableid AS deliverable_id, projectid AS project_id, name AS deliverable_name,
           CASE WHEN regexp_matches(trim(created_at), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(trim(created_at), '%Y-%m-%d %H:%M:%S') WHEN regexp_matches(trim(created_at), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(CAST(try_strptime(trim(created_at), '%Y-%m-%d') AS DATE) AS TIMESTAMP) END AS created_at_ts, price, CASE WHEN regexp_matches(trim(planned_start_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(planned_start_date), 1, 10), '%Y-%m-%d') AS DATE) END AS planned_start_date,
           CASE WHEN regexp_matches(trim(actual_start_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(actual_start_date), 1, 10), '%Y-%m-%d') AS DATE) END AS actual_start_date, planned_hours, CASE WHEN regexp_matches(trim(due_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(due_date), 1, 10), '%Y-%m-%d') AS DATE) END AS due_date,
           status AS deliverable_status, progress AS progress_pct,
           CASE WHEN regexp_matches(trim(submission_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(submission_date), 1, 10), '%Y-%m-%d') AS DATE) END AS submission_date, CASE WHEN regexp_matches(trim(invoiced_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(invoiced_date), 1, 10), '%Y-%m-%d') AS DATE) END AS invoiced_date,
           CASE WHEN regexp_matches(trim(last_update), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(trim(last_update), '%Y-%m-%d %H:%M:%S') WHEN regexp_matches(trim(last_update), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(CAST(try_strptime(trim(last_update), '%Y-%m-%d') AS DATE) AS TIMESTAMP) END AS last_update_ts
    FROM deliverable
), cur AS (
    SELECT projectid AS project_id, md5(projectid || '|2026-01-01 00:00:00') AS project_key,
           md5(CAST(clientid AS VARCHAR)) AS client_key, md5(CAST(unitid AS VARCHAR)) AS business_unit_key
    FROM project
)
SELECT md5(d.deliverable_id) AS deliverable_key, d.deliverable_id, cur.project_key, d.project_id,
       d.deliverable_name, CAST(year(d.planned_start_date) * 10000 + month(d.planned_start_date) * 100 + day(d.planned_start_date) AS INTEGER) AS planned_start_date_key,
       CAST(year(d.due_date) * 10000 + month(d.due_date) * 100 + day(d.due_date) AS INTEGER) AS due_date_key, CAST(year(d.actual_start_date) * 10000 + month(d.actual_start_date) * 100 + day(d.actual_start_date) AS INTEGER) AS actual_start_date_key,
       CAST(year(d.submission_date) * 10000 + month(d.submission_date) * 100 + day(d.submission_date) AS INTEGER) AS submission_date_key, CAST(year(d.invoiced_date) * 10000 + month(d.invoiced_date) * 100 + day(d.invoiced_date) AS INTEGER) AS invoiced_date_key,
       d.planned_hours, d.price, d.deliverable_status, d.progress_pct
FROM d LEFT JOIN cur ON d.project_id = cur.project_id
