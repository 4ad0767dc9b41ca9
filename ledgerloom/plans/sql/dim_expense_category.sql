-- Distinct category texts of validly dated expenses, hash-keyed.
SELECT md5(category) AS category_key, category AS category_name
FROM (SELECT DISTINCT category FROM projectexpense
      WHERE category IS NOT NULL AND CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END IS NOT NULL) c
