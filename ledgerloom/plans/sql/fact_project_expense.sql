-- One row per validly dated expense with hash and dimension keys.
WITH e AS (
    SELECT recordid AS expense_id, projectid AS project_id, deliverableid AS deliverable_id,
           expense_date, amount AS expense_amount, description, category AS category_name,
           coalesce(is_billable = 1, false) AS is_billable,
           CAST(year(expense_date) * 100 + month(expense_date) AS INTEGER) AS year_month_int, CAST(year(expense_date) * 10000 + month(expense_date) * 100 + day(expense_date) AS INTEGER) AS expense_date_key
    FROM (SELECT *, CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END AS expense_date FROM projectexpense) t
    WHERE expense_date IS NOT NULL
), cur AS (
    SELECT projectid AS project_id, md5(projectid || '|2026-01-01 00:00:00') AS project_key,
           md5(CAST(clientid AS VARCHAR)) AS client_key, md5(CAST(unitid AS VARCHAR)) AS business_unit_key
    FROM project
)
SELECT md5(e.expense_id) AS expense_key, e.expense_id, e.expense_date_key AS date_key, cur.project_key,
       CASE WHEN dl.deliverableid IS NOT NULL THEN md5(e.deliverable_id) END AS deliverable_key,
       md5(e.category_name) AS category_key, e.expense_amount, e.is_billable, e.description
FROM e
LEFT JOIN cur ON cur.project_id = e.project_id
LEFT JOIN deliverable dl ON dl.deliverableid = e.deliverable_id
