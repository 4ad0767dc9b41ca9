-- Distinct consultants with a valid time entry per month (exact).
SELECT CAST(year(CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END) * 100 + month(CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END) AS INTEGER) AS year_month_int, count(DISTINCT consultantid) AS active_consultants
FROM consultantdeliverable WHERE CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END IS NOT NULL GROUP BY 1
