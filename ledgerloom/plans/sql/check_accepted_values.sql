-- Values outside the accepted domains.
SELECT 'consultanttitlehistory.event_type' AS check_name, event_type AS value, count(*) AS value_rows
FROM consultanttitlehistory
WHERE event_type IS NOT NULL AND event_type NOT IN ('Hire', 'Promotion', 'Raise', 'Layoff') GROUP BY 2
UNION ALL
SELECT 'project.type', type, count(*) FROM project
WHERE type IS NOT NULL AND type NOT IN ('Fixed', 'Time and Material') GROUP BY 2
UNION ALL
SELECT 'project.status', status, count(*) FROM project
WHERE status IS NOT NULL AND status NOT IN ('Not Started', 'In Progress', 'Completed') GROUP BY 2
UNION ALL
SELECT 'deliverable.status', status, count(*) FROM deliverable
WHERE status IS NOT NULL AND status NOT IN ('Not Started', 'In Progress', 'Completed') GROUP BY 2
