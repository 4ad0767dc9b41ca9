-- Contract value, invoiced to date and backlog per fixed-price project as of 2026-05-03.
WITH d AS (
    SELECT deliverableid AS deliverable_id, projectid AS project_id, name AS deliverable_name,
           CASE WHEN regexp_matches(trim(created_at), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(trim(created_at), '%Y-%m-%d %H:%M:%S') WHEN regexp_matches(trim(created_at), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(CAST(try_strptime(trim(created_at), '%Y-%m-%d') AS DATE) AS TIMESTAMP) END AS created_at_ts, price, CASE WHEN regexp_matches(trim(planned_start_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(planned_start_date), 1, 10), '%Y-%m-%d') AS DATE) END AS planned_start_date,
           CASE WHEN regexp_matches(trim(actual_start_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(actual_start_date), 1, 10), '%Y-%m-%d') AS DATE) END AS actual_start_date, planned_hours, CASE WHEN regexp_matches(trim(due_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(due_date), 1, 10), '%Y-%m-%d') AS DATE) END AS due_date,
           status AS deliverable_status, progress AS progress_pct,
           CASE WHEN regexp_matches(trim(submission_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(submission_date), 1, 10), '%Y-%m-%d') AS DATE) END AS submission_date, CASE WHEN regexp_matches(trim(invoiced_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(invoiced_date), 1, 10), '%Y-%m-%d') AS DATE) END AS invoiced_date,
           CASE WHEN regexp_matches(trim(last_update), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(trim(last_update), '%Y-%m-%d %H:%M:%S') WHEN regexp_matches(trim(last_update), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(CAST(try_strptime(trim(last_update), '%Y-%m-%d') AS DATE) AS TIMESTAMP) END AS last_update_ts
    FROM deliverable
), p AS (
    SELECT projectid AS project_id, CASE WHEN regexp_matches(trim(created_at), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(trim(created_at), '%Y-%m-%d %H:%M:%S') WHEN regexp_matches(trim(created_at), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(CAST(try_strptime(trim(created_at), '%Y-%m-%d') AS DATE) AS TIMESTAMP) END AS created_at_ts, clientid AS client_id,
           unitid AS business_unit_id, name AS project_name, type AS project_type, price AS contract_value,
           estimated_budget, planned_hours, CASE WHEN regexp_matches(trim(planned_start_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(planned_start_date), 1, 10), '%Y-%m-%d') AS DATE) END AS planned_start_date,
           CASE WHEN regexp_matches(trim(planned_end_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(planned_end_date), 1, 10), '%Y-%m-%d') AS DATE) END AS planned_end_date, status AS project_status,
           CASE WHEN regexp_matches(trim(actual_start_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(actual_start_date), 1, 10), '%Y-%m-%d') AS DATE) END AS actual_start_date, CASE WHEN regexp_matches(trim(actual_end_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(actual_end_date), 1, 10), '%Y-%m-%d') AS DATE) END AS actual_end_date,
           progress AS progress_pct, CASE WHEN regexp_matches(trim(last_update), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(trim(last_update), '%Y-%m-%d %H:%M:%S') WHEN regexp_matches(trim(last_update), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(CAST(try_strptime(trim(last_update), '%Y-%m-%d') AS DATE) AS TIMESTAMP) END AS last_update_ts
    FROM project
)
SELECT p.project_id, p.contract_value,
       coalesce((SELECT sum(price) FROM d WHERE d.project_id = p.project_id AND d.price IS NOT NULL
                 AND d.invoiced_date <= DATE '2026-05-03'), 0) AS invoiced_to_date,
       p.contract_value - coalesce((SELECT sum(price) FROM d WHERE d.project_id = p.project_id
                 AND d.price IS NOT NULL AND d.invoiced_date <= DATE '2026-05-03'), 0) AS backlog,
       (SELECT count(*) FROM d WHERE d.project_id = p.project_id AND d.price IS NOT NULL
                 AND (d.invoiced_date IS NULL OR d.invoiced_date > DATE '2026-05-03')) AS uninvoiced_deliverables
FROM p WHERE p.project_type = 'Fixed'
