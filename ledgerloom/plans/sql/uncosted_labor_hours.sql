-- Hours logged without a cost rate, per project and month.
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
)
SELECT d.projectid AS project_id, cd.year_month_int, sum(cd.hours_worked) AS uncosted_hours,
       count(*) AS uncosted_entries
FROM cd JOIN deliverable d ON d.deliverableid = cd.deliverable_id
WHERE NOT EXISTS (SELECT 1 FROM cr WHERE cr.consultant_id = cd.consultant_id AND cr.valid_from <= cd.work_date
                  AND (cr.valid_to IS NULL OR cd.work_date <= cr.valid_to) AND cr.hourly_cost_rate IS NOT NULL)
GROUP BY 1, 2
