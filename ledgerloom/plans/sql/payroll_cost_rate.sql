-- Monthly pay divided by logged hours per consultant.
WITH pay AS (
    SELECT consultant_id, year_month_int, sum(amount) AS payroll_amount FROM (
        SELECT recordid AS record_id, consultantid AS consultant_id, amount, pd AS payment_date,
           CAST(year(pd) * 100 + month(pd) AS INTEGER) AS year_month_int
    FROM (SELECT *, CASE WHEN regexp_matches(trim(payment_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(payment_date), 1, 10), '%Y-%m-%d') AS DATE) END AS pd FROM payroll) t
    WHERE pd IS NOT NULL
    ) s GROUP BY 1, 2
), hrs AS (
    SELECT consultant_id, year_month_int, sum(hours_worked) AS hours FROM (
        SELECT recordid AS record_id, consultantid AS consultant_id, deliverableid AS deliverable_id,
           work_date, hours AS hours_worked, CASE WHEN regexp_matches(trim(last_update), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(trim(last_update), '%Y-%m-%d %H:%M:%S') WHEN regexp_matches(trim(last_update), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(CAST(try_strptime(trim(last_update), '%Y-%m-%d') AS DATE) AS TIMESTAMP) END AS last_update_ts,
           CAST(year(work_date) * 100 + month(work_date) AS INTEGER) AS year_month_int, CAST(year(last_day(work_date)) * 10000 + month(last_day(work_date)) * 100 + day(last_day(work_date)) AS INTEGER) AS month_end_date_key
    FROM (SELECT *, CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END AS work_date FROM consultantdeliverable) t
    WHERE work_date IS NOT NULL
    ) s GROUP BY 1, 2
)
SELECT coalesce(pay.consultant_id, hrs.consultant_id) AS consultant_id,
       coalesce(pay.year_month_int, hrs.year_month_int) AS year_month_int, pay.payroll_amount, hrs.hours,
       CASE WHEN pay.payroll_amount IS NOT NULL AND hrs.hours > 0
            THEN CAST(pay.payroll_amount AS DOUBLE) / CAST(hrs.hours AS DOUBLE) END AS payroll_cost_rate
FROM pay FULL JOIN hrs ON pay.consultant_id IS NOT DISTINCT FROM hrs.consultant_id
                      AND pay.year_month_int IS NOT DISTINCT FROM hrs.year_month_int
