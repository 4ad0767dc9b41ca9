-- Total and billable expense per project and month.
WITH e AS (
    SELECT recordid AS expense_id, projectid AS project_id, deliverableid AS deliverable_id,
           expense_date, amount AS expense_amount, description, category AS category_name,
           coalesce(is_billable = 1, false) AS is_billable,
           CAST(year(expense_date) * 100 + month(expense_date) AS INTEGER) AS year_month_int, CAST(year(expense_date) * 10000 + month(expense_date) * 100 + day(expense_date) AS INTEGER) AS expense_date_key
    FROM (SELECT *, CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END AS expense_date FROM projectexpense) t
    WHERE expense_date IS NOT NULL
)
SELECT project_id, year_month_int, sum(expense_amount) AS expense_cost,
       sum(CASE WHEN is_billable THEN expense_amount ELSE 0 END) AS billable_expense_amount
FROM e GROUP BY project_id, year_month_int
