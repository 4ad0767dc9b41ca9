-- Project versions after one load into an empty history at 2026-01-01 00:00:00.
WITH p AS (
    SELECT projectid AS project_id, CASE WHEN regexp_matches(trim(created_at), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(trim(created_at), '%Y-%m-%d %H:%M:%S') WHEN regexp_matches(trim(created_at), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(CAST(try_strptime(trim(created_at), '%Y-%m-%d') AS DATE) AS TIMESTAMP) END AS created_at_ts, clientid AS client_id,
           unitid AS business_unit_id, name AS project_name, type AS project_type, price AS contract_value,
           estimated_budget, planned_hours, CASE WHEN regexp_matches(trim(planned_start_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(planned_start_date), 1, 10), '%Y-%m-%d') AS DATE) END AS planned_start_date,
           CASE WHEN regexp_matches(trim(planned_end_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(planned_end_date), 1, 10), '%Y-%m-%d') AS DATE) END AS planned_end_date, status AS project_status,
           CASE WHEN regexp_matches(trim(actual_start_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(actual_start_date), 1, 10), '%Y-%m-%d') AS DATE) END AS actual_start_date, CASE WHEN regexp_matches(trim(actual_end_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(actual_end_date), 1, 10), '%Y-%m-%d') AS DATE) END AS actual_end_date,
           progress AS progress_pct, CASE WHEN regexp_matches(trim(last_update), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(trim(last_update), '%Y-%m-%d %H:%M:%S') WHEN regexp_matches(trim(last_update), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(CAST(try_strptime(trim(last_update), '%Y-%m-%d') AS DATE) AS TIMESTAMP) END AS last_update_ts
    FROM project
)
SELECT md5(project_id || '|2026-01-01 00:00:00') AS project_key, project_id, project_name, project_type,
       project_status, md5(CAST(client_id AS VARCHAR)) AS client_key,
       md5(CAST(business_unit_id AS VARCHAR)) AS business_unit_key, client_id, business_unit_id,
       CAST(year(planned_start_date) * 10000 + month(planned_start_date) * 100 + day(planned_start_date) AS INTEGER) AS planned_start_date_key, CAST(year(planned_end_date) * 10000 + month(planned_end_date) * 100 + day(planned_end_date) AS INTEGER) AS planned_end_date_key,
       CAST(year(actual_start_date) * 10000 + month(actual_start_date) * 100 + day(actual_start_date) AS INTEGER) AS actual_start_date_key, CAST(year(actual_end_date) * 10000 + month(actual_end_date) * 100 + day(actual_end_date) AS INTEGER) AS actual_end_date_key,
       contract_value, estimated_budget, planned_hours, progress_pct,
       TIMESTAMP '2026-01-01 00:00:00' AS dbt_valid_from, CAST(NULL AS TIMESTAMP) AS dbt_valid_to, true AS is_current
FROM p
