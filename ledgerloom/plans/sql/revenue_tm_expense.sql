-- Billable time-and-material expenses at cost.
WITH e AS (
    SELECT recordid AS expense_id, projectid AS project_id, deliverableid AS deliverable_id,
           expense_date, amount AS expense_amount, description, category AS category_name,
           coalesce(is_billable = 1, false) AS is_billable,
           CAST(year(expense_date) * 100 + month(expense_date) AS INTEGER) AS year_month_int, CAST(year(expense_date) * 10000 + month(expense_date) * 100 + day(expense_date) AS INTEGER) AS expense_date_key
    FROM (SELECT *, CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END AS expense_date FROM projectexpense) t
    WHERE expense_date IS NOT NULL
), p AS (
    SELECT projectid AS project_id, CASE WHEN regexp_matches(trim(created_at), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(trim(created_at), '%Y-%m-%d %H:%M:%S') WHEN regexp_matches(trim(created_at), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(CAST(try_strptime(trim(created_at), '%Y-%m-%d') AS DATE) AS TIMESTAMP) END AS created_at_ts, clientid AS client_id,
           unitid AS business_unit_id, name AS project_name, type AS project_type, price AS contract_value,
           estimated_budget, planned_hours, CASE WHEN regexp_matches(trim(planned_start_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(planned_start_date), 1, 10), '%Y-%m-%d') AS DATE) END AS planned_start_date,
           CASE WHEN regexp_matches(trim(planned_end_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(planned_end_date), 1, 10), '%Y-%m-%d') AS DATE) END AS planned_end_date, status AS project_status,
           CASE WHEN regexp_matches(trim(actual_start_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(actual_start_date), 1, 10), '%Y-%m-%d') AS DATE) END AS actual_start_date, CASE WHEN regexp_matches(trim(actual_end_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(actual_end_date), 1, 10), '%Y-%m-%d') AS DATE) END AS actual_end_date,
           progress AS progress_pct, CASE WHEN regexp_matches(trim(last_update), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(trim(last_update), '%Y-%m-%d %H:%M:%S') WHEN regexp_matches(trim(last_update), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(CAST(try_strptime(trim(last_update), '%Y-%m-%d') AS DATE) AS TIMESTAMP) END AS last_update_ts
    FROM project
)
SELECT e.project_id, e.year_month_int, sum(e.expense_amount) AS revenue_recognized
FROM e JOIN p ON e.project_id = p.project_id AND p.project_type = 'Time and Material'
WHERE e.is_billable
GROUP BY 1, 2
