-- Billable 2024 expenses by category through the star (NULL categories drop).
SELECT category AS category_name, count(*) AS expense_count, round(sum(amount), 2) AS total_amount
FROM projectexpense
WHERE is_billable = 1 AND year(CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END) = 2024 AND category IS NOT NULL
GROUP BY category
