-- Monthly pay against one twelfth of the salary in force at month-end.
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
), paid AS (
    SELECT consultant_id, year_month_int, sum(amount) AS paid, last_day(max(payment_date)) AS me FROM (
        SELECT recordid AS record_id, consultantid AS consultant_id, amount, pd AS payment_date,
           CAST(year(pd) * 100 + month(pd) AS INTEGER) AS year_month_int
    FROM (SELECT *, CASE WHEN regexp_matches(trim(payment_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(payment_date), 1, 10), '%Y-%m-%d') AS DATE) END AS pd FROM payroll) t
    WHERE pd IS NOT NULL
    ) s GROUP BY 1, 2
), pick AS (
    SELECT * FROM (
        SELECT paid.consultant_id, paid.year_month_int, cr.salary,
               row_number() OVER (PARTITION BY paid.consultant_id, paid.year_month_int ORDER BY cr.valid_from DESC) AS rn
        FROM paid JOIN cr ON cr.consultant_id = paid.consultant_id AND cr.valid_from <= paid.me
                         AND (cr.valid_to IS NULL OR paid.me <= cr.valid_to)
    ) x WHERE rn = 1
)
SELECT paid.consultant_id, paid.year_month_int, paid.paid,
       CAST(round(CAST(pick.salary AS DECIMAL(18,4)) / 12, 2) AS DECIMAL(15,2)) AS expected,
       paid.paid - CAST(round(CAST(pick.salary AS DECIMAL(18,4)) / 12, 2) AS DECIMAL(15,2)) AS difference
FROM paid LEFT JOIN pick ON pick.consultant_id = paid.consultant_id AND pick.year_month_int = paid.year_month_int
