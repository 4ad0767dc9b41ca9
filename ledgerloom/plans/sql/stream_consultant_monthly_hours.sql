-- Monthly billable and non-billable hours per consultant; invalid dates form a NULL month.
SELECT consultantid AS consultant_id, CAST(date_trunc('month', CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END) AS DATE) AS month_start_date, sum(billable_hours) AS billable_hours,
       sum(table_nonbillablehours) AS non_billable_hours
FROM non_billable_hours GROUP BY 1, 2
