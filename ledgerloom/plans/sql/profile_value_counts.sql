-- Value frequencies of the profiled source columns, NULL included.
SELECT 'projectexpense.category' AS column_name, category AS value, count(*) AS value_rows FROM projectexpense GROUP BY 2
UNION ALL
SELECT 'projectexpense.is_billable', CAST(is_billable AS VARCHAR), count(*) FROM projectexpense GROUP BY 2
UNION ALL
SELECT 'project.type', type, count(*) FROM project GROUP BY 2
UNION ALL
SELECT 'project.status', status, count(*) FROM project GROUP BY 2
UNION ALL
SELECT 'deliverable.status', status, count(*) FROM deliverable GROUP BY 2
UNION ALL
SELECT 'consultanttitlehistory.event_type', event_type, count(*) FROM consultanttitlehistory GROUP BY 2
