-- Time-and-material hours earning nothing: no title period, or no rate for the title.
WITH th AS (
    SELECT record_id, consultant_id, title_id, start_date,
           CAST(nxt - 1 AS DATE) AS end_date, event_type, salary, last_update_ts, nxt IS NULL AS is_current
    FROM (
        SELECT *, lead(start_date) OVER (PARTITION BY consultant_id
                                         ORDER BY start_date ASC NULLS LAST, record_id ASC) AS nxt
        FROM (
            SELECT recordid AS record_id, consultantid AS consultant_id, titleid AS title_id,
                   CASE WHEN regexp_matches(trim(start_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(start_date), 1, 10), '%Y-%m-%d') AS DATE) END AS start_date, event_type, salary,
                   CASE WHEN regexp_matches(trim(last_update), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(trim(last_update), '%Y-%m-%d %H:%M:%S') WHEN regexp_matches(trim(last_update), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(CAST(try_strptime(trim(last_update), '%Y-%m-%d') AS DATE) AS TIMESTAMP) END AS last_update_ts
            FROM consultanttitlehistory
        ) e
    ) p
), cd AS (
    SELECT recordid AS record_id, consultantid AS consultant_id, deliverableid AS deliverable_id,
           work_date, hours AS hours_worked, CASE WHEN regexp_matches(trim(last_update), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(trim(last_update), '%Y-%m-%d %H:%M:%S') WHEN regexp_matches(trim(last_update), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(CAST(try_strptime(trim(last_update), '%Y-%m-%d') AS DATE) AS TIMESTAMP) END AS last_update_ts,
           CAST(year(work_date) * 100 + month(work_date) AS INTEGER) AS year_month_int, CAST(year(last_day(work_date)) * 10000 + month(last_day(work_date)) * 100 + day(last_day(work_date)) AS INTEGER) AS month_end_date_key
    FROM (SELECT *, CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END AS work_date FROM consultantdeliverable) t
    WHERE work_date IS NOT NULL
), ent AS (
    SELECT d.projectid AS project_id, cd.year_month_int, cd.hours_worked,
           per.title_id, per.title_id IS NOT NULL OR per.consultant_id IS NOT NULL AS titled
    FROM cd
    JOIN deliverable d ON d.deliverableid = cd.deliverable_id
    JOIN project p ON p.projectid = d.projectid AND p.type = 'Time and Material'
    LEFT JOIN th per ON per.consultant_id = cd.consultant_id AND per.event_type IN ('Hire', 'Promotion', 'Raise')
                    AND per.start_date <= cd.work_date AND (per.end_date IS NULL OR cd.work_date <= per.end_date)
), flagged AS (
    SELECT ent.*, EXISTS (SELECT 1 FROM projectbillingrate br
                          WHERE br.projectid = ent.project_id AND br.titleid = ent.title_id) AS rated
    FROM ent
)
SELECT project_id, year_month_int,
       coalesce(sum(CASE WHEN NOT titled THEN hours_worked ELSE 0 END), 0) AS hours_without_title,
       coalesce(sum(CASE WHEN titled AND NOT rated THEN hours_worked ELSE 0 END), 0) AS hours_without_rate
FROM flagged
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE NOT titled OR NOT rated) > 0
