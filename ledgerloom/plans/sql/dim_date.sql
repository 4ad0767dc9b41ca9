-- Months holding a validly dated time entry or expense.
SELECT CAST(year(m) * 10000 + month(m) * 100 + day(m) AS INTEGER) AS date_key, m AS month_start_date, CAST(month(m) AS INTEGER) AS month,
           CAST(quarter(m) AS INTEGER) AS quarter, CAST(year(m) AS INTEGER) AS year
    FROM (
        SELECT CAST(date_trunc('month', CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END) AS DATE) AS m FROM consultantdeliverable
        UNION
        SELECT CAST(date_trunc('month', CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END) AS DATE) AS m FROM projectexpense
    ) u WHERE m IS NOT NULL
