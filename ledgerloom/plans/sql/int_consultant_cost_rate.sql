-- Hourly cost per salaried period: salary / 2080, half up to 6 places.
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
)
SELECT consultant_id, title_id, salary, start_date AS valid_from, end_date AS valid_to,
           (CAST((CAST(salary * 100 AS HUGEINT) * 10000 + 1040) // 2080 AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6))) AS hourly_cost_rate
    FROM th WHERE event_type IN ('Hire', 'Promotion', 'Raise')
