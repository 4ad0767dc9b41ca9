-- Distinct consultants per project and month (exact).
SELECT d.projectid AS project_id, CAST(year(CASE WHEN regexp_matches(trim(cd.date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(cd.date), 1, 10), '%Y-%m-%d') AS DATE) END) * 100 + month(CASE WHEN regexp_matches(trim(cd.date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(cd.date), 1, 10), '%Y-%m-%d') AS DATE) END) AS INTEGER) AS year_month_int, count(DISTINCT cd.consultantid) AS consultants
FROM consultantdeliverable cd JOIN deliverable d ON d.deliverableid = cd.deliverableid
WHERE CASE WHEN regexp_matches(trim(cd.date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(cd.date), 1, 10), '%Y-%m-%d') AS DATE) END IS NOT NULL GROUP BY 1, 2
