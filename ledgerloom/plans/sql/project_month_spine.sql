-- One row per project and calendar month-end from its start month up to min(end, as_of).
WITH p AS (
    SELECT projectid AS project_id, CASE WHEN regexp_matches(trim(created_at), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(trim(created_at), '%Y-%m-%d %H:%M:%S') WHEN regexp_matches(trim(created_at), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(CAST(try_strptime(trim(created_at), '%Y-%m-%d') AS DATE) AS TIMESTAMP) END AS created_at_ts, clientid AS client_id,
           unitid AS business_unit_id, name AS project_name, type AS project_type, price AS contract_value,
           estimated_budget, planned_hours, CASE WHEN regexp_matches(trim(planned_start_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(planned_start_date), 1, 10), '%Y-%m-%d') AS DATE) END AS planned_start_date,
           CASE WHEN regexp_matches(trim(planned_end_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(planned_end_date), 1, 10), '%Y-%m-%d') AS DATE) END AS planned_end_date, status AS project_status,
           CASE WHEN regexp_matches(trim(actual_start_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(actual_start_date), 1, 10), '%Y-%m-%d') AS DATE) END AS actual_start_date, CASE WHEN regexp_matches(trim(actual_end_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(actual_end_date), 1, 10), '%Y-%m-%d') AS DATE) END AS actual_end_date,
           progress AS progress_pct, CASE WHEN regexp_matches(trim(last_update), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(trim(last_update), '%Y-%m-%d %H:%M:%S') WHEN regexp_matches(trim(last_update), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(CAST(try_strptime(trim(last_update), '%Y-%m-%d') AS DATE) AS TIMESTAMP) END AS last_update_ts
    FROM project
), cal AS (
    SELECT CAST(d AS DATE) AS m FROM range(TIMESTAMP '2020-01-01', TIMESTAMP '2031-01-01', INTERVAL 1 DAY) t(d)
    WHERE last_day(CAST(d AS DATE)) = CAST(d AS DATE)
), s AS (
    SELECT p.project_id, md5(p.project_id || '|2026-01-01 00:00:00') AS project_key, cal.m AS month_end
    FROM p
    JOIN cal ON cal.m >= CAST(date_trunc('month', coalesce(p.actual_start_date, p.planned_start_date)) AS DATE)
            AND cal.m <= least(coalesce(coalesce(p.actual_end_date, p.planned_end_date), DATE '2026-05-03'), DATE '2026-05-03')
)
SELECT project_id, project_key, CAST(year(month_end) * 10000 + month(month_end) * 100 + day(month_end) AS INTEGER) AS month_key, month_end, CAST(year(month_end) * 100 + month(month_end) AS INTEGER) AS year_month_int
FROM s
