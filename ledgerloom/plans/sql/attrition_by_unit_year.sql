-- Hires, leavers and year-end headcount per business unit and year, counted directly.
WITH ev AS (
    SELECT consultantid, event_type, CASE WHEN regexp_matches(trim(start_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(start_date), 1, 10), '%Y-%m-%d') AS DATE) END AS sd FROM consultanttitlehistory
), t AS (
    SELECT c.consultantid, c.businessunitid AS business_unit_id,
           (SELECT min(sd) FROM ev WHERE ev.consultantid = c.consultantid AND event_type = 'Hire') AS hire_date,
           (SELECT max(sd) FROM ev WHERE ev.consultantid = c.consultantid AND event_type = 'Layoff') AS termination_date
    FROM consultant c
), y AS (
    SELECT DISTINCT business_unit_id, year(hire_date) AS year FROM t WHERE hire_date IS NOT NULL
    UNION
    SELECT DISTINCT business_unit_id, year(termination_date) FROM t WHERE termination_date IS NOT NULL
)
SELECT y.business_unit_id, CAST(y.year AS INTEGER) AS year,
       (SELECT count(*) FROM t WHERE t.business_unit_id IS NOT DISTINCT FROM y.business_unit_id
            AND year(t.hire_date) = y.year) AS hires,
       (SELECT count(*) FROM t WHERE t.business_unit_id IS NOT DISTINCT FROM y.business_unit_id
            AND year(t.termination_date) = y.year) AS leavers,
       (SELECT count(*) FROM t WHERE t.business_unit_id IS NOT DISTINCT FROM y.business_unit_id
            AND t.hire_date <= make_date(CAST(y.year AS INTEGER), 12, 31)
            AND (t.termination_date IS NULL OR t.termination_date > make_date(CAST(y.year AS INTEGER), 12, 31)))
           AS headcount_end
FROM y
