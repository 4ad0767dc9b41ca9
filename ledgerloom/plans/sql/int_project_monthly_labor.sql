-- Labor hours and cost per project-month, each entry priced at its own work date.
WITH th AS (
    SELECT record_id, consultant_id, title_id, start_date,
           CAST(nxt - 1 AS DATE) AS end_date, event_type, salary, last_update_ts, nxt IS NULL AS is_current
    FROM (
        SELECT *, lead(start_date) OVER (PARTITION BY consultant_id
                                         ORDER BY start_date ASC NULLS LAST, record_id ASC) AS nxt
        FROM (
            SELECT recordid AS record_id, consultantid AS consultant_id, titleid AS title_id,
                   CASE WHEN regexp_matches(trim(start_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(start_date), 1, 10), '%Y-%m-%d') AS DATE) END AS start_date, event_type, salary,
                   CASE WHEN regexp_matches(trim(last_update), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(trim(last_update), '%Y-%m-%d %H:%M:%S') WHEN regexp_matches(trim(last_update), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(CAST(try_strptime(trim(last_update), '%Y-%m-%d') AS DATE) AS TIMESTAMP) END AS last_update_ts
            FROM consultanttitlehistory
        ) e
    ) p
), cr AS (
    SELECT consultant_id, title_id, salary, start_date AS valid_from, end_date AS valid_to,
           (CAST((CAST(salary * 100 AS HUGEINT) * 10000 + 1040) // 2080 AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6))) AS hourly_cost_rate
    FROM th WHERE event_type IN ('Hire', 'Promotion', 'Raise')
), cd AS (
    SELECT recordid AS record_id, consultantid AS consultant_id, deliverableid AS deliverable_id,
           work_date, hours AS hours_worked, CASE WHEN regexp_matches(trim(last_update), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(trim(last_update), '%Y-%m-%d %H:%M:%S') WHEN regexp_matches(trim(last_update), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(CAST(try_strptime(trim(last_update), '%Y-%m-%d') AS DATE) AS TIMESTAMP) END AS last_update_ts,
           CAST(year(work_date) * 100 + month(work_date) AS INTEGER) AS year_month_int, CAST(year(last_day(work_date)) * 10000 + month(last_day(work_date)) * 100 + day(last_day(work_date)) AS INTEGER) AS month_end_date_key
    FROM (SELECT *, CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END AS work_date FROM consultantdeliverable) t
    WHERE work_date IS NOT NULL
), d AS (
    SELECT deliverableid AS deliverable_id, projectid AS project_id, name AS deliverable_name,
           CASE WHEN regexp_matches(trim(created_at), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(trim(created_at), '%Y-%m-%d %H:%M:%S') WHEN regexp_matches(trim(created_at), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(CAST(try_strptime(trim(created_at), '%Y-%m-%d') AS DATE) AS TIMESTAMP) END AS created_at_ts, price, CASE WHEN regexp_matches(trim(planned_start_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(planned_start_date), 1, 10), '%Y-%m-%d') AS DATE) END AS planned_start_date,
           CASE WHEN regexp_matches(trim(actual_start_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(actual_start_date), 1, 10), '%Y-%m-%d') AS DATE) END AS actual_start_date, planned_hours, CASE WHEN regexp_matches(trim(due_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(due_date), 1, 10), '%Y-%m-%d') AS DATE) END AS due_date,
           status AS deliverable_status, progress AS progress_pct,
           CASE WHEN regexp_matches(trim(submission_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(submission_date), 1, 10), '%Y-%m-%d') AS DATE) END AS submission_date, CASE WHEN regexp_matches(trim(invoiced_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(invoiced_date), 1, 10), '%Y-%m-%d') AS DATE) END AS invoiced_date,
           CASE WHEN regexp_matches(trim(last_update), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(trim(last_update), '%Y-%m-%d %H:%M:%S') WHEN regexp_matches(trim(last_update), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(CAST(try_strptime(trim(last_update), '%Y-%m-%d') AS DATE) AS TIMESTAMP) END AS last_update_ts
    FROM deliverable
)
SELECT project_id, year_month_int, labor_cost, total_hours FROM (
    SELECT d.project_id, cd.year_month_int, sum(cd.hours_worked) AS total_hours,
           sum(cd.hours_worked * cr.hourly_cost_rate) AS labor_cost
    FROM cd
    JOIN d ON cd.deliverable_id = d.deliverable_id
    LEFT JOIN cr ON cr.consultant_id = cd.consultant_id AND cd.work_date >= cr.valid_from
                AND (cr.valid_to IS NULL OR cd.work_date <= cr.valid_to)
    GROUP BY 1, 2
) x
