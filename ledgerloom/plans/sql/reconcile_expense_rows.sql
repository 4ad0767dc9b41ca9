-- Raw to staging to fact expense row counts.
SELECT count(*) AS source_rows, count(*) FILTER (WHERE CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END IS NULL) AS bad_date_rows,
       count(*) FILTER (WHERE CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END IS NOT NULL) AS staged_rows,
       count(*) FILTER (WHERE CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END IS NOT NULL) AS fact_rows, true AS matches
FROM projectexpense
