-- Planned against logged hours per project, over deliverables with a valid submission date.
WITH entries AS (
    SELECT deliverableid AS deliverable_id, hours
    FROM consultantdeliverable
    WHERE regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') IS NOT NULL
),
logged AS (
    SELECT deliverable_id, sum(hours) AS logged FROM entries GROUP BY deliverable_id
),
submitted AS (
    SELECT deliverableid AS deliverable_id, projectid AS project_id, planned_hours
    FROM deliverable
    WHERE regexp_matches(trim(submission_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(substr(trim(submission_date), 1, 10), '%Y-%m-%d') IS NOT NULL
),
per AS (
    SELECT s.project_id,
           count(*) AS submitted_deliverables,
           sum(s.planned_hours) AS planned_hours,
           sum(coalesce(l.logged, 0)) AS actual_hours,
           sum(CASE WHEN s.planned_hours IS NOT NULL AND coalesce(l.logged, 0) > s.planned_hours THEN 1 ELSE 0 END)
               AS overrun_deliverables
    FROM submitted s LEFT JOIN logged l ON s.deliverable_id = l.deliverable_id
    GROUP BY s.project_id
)
SELECT project_id, submitted_deliverables, planned_hours, actual_hours,
       actual_hours - coalesce(planned_hours, 0) AS hours_variance,
       overrun_deliverables,
       CASE WHEN planned_hours <> 0 THEN CAST(actual_hours AS DOUBLE) / CAST(planned_hours AS DOUBLE) END
           AS actual_to_planned_ratio
FROM per
