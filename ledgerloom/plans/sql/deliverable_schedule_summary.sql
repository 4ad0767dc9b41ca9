-- Late, on-time, open-overdue and undated deliverables per project as of 2026-05-03.
SELECT projectid AS project_id, count(*) AS deliverables,
       count(*) FILTER (WHERE sub > due) AS late,
       count(*) FILTER (WHERE sub <= due) AS on_time,
       count(*) FILTER (WHERE sub IS NULL AND due < DATE '2026-05-03' AND status IS DISTINCT FROM 'Completed') AS open_overdue,
       count(*) FILTER (WHERE due IS NULL) AS undated,
       avg(CASE WHEN sub > due THEN date_diff('day', due, sub) END) AS avg_days_late
FROM (SELECT projectid, status, CASE WHEN regexp_matches(trim(due_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(due_date), 1, 10), '%Y-%m-%d') AS DATE) END AS due, CASE WHEN regexp_matches(trim(submission_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(submission_date), 1, 10), '%Y-%m-%d') AS DATE) END AS sub FROM deliverable) d
GROUP BY projectid
