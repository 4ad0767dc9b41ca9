-- Validly dated salary payments with month number.
SELECT recordid AS record_id, consultantid AS consultant_id, amount, pd AS payment_date,
           CAST(year(pd) * 100 + month(pd) AS INTEGER) AS year_month_int
    FROM (SELECT *, CASE WHEN regexp_matches(trim(payment_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(payment_date), 1, 10), '%Y-%m-%d') AS DATE) END AS pd FROM payroll) t
    WHERE pd IS NOT NULL
