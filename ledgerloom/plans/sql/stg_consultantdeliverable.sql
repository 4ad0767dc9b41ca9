-- Validly dated time entries with month number and month-end date key.
SELECT recordid AS record_id, consultantid AS consultant_id, deliverableid AS deliverable_id,
           work_date, hours AS hours_worked, CASE WHEN regexp_matches(trim(last_update), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(trim(last_update), '%Y-%m-%d %H:%M:%S') END AS last_update_ts,
           CAST(year(work_date) * 100 + month(work_date) AS INTEGER) AS year_month_int, CAST(year(last_day(work_date)) * 10000 + month(last_day(work_date)) * 100 + day(last_day(work_date)) AS INTEGER) AS month_end_date_key
    FROM (SELECT *, CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END AS work_date FROM consultantdeliverable) t
    WHERE work_date IS NOT NULL
