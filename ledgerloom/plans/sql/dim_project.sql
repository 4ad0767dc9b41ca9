-- Sequence-keyed projects; dates stay as source text.
SELECT row_number() OVER (ORDER BY projectid) AS project_key, projectid AS project_id, name AS project_name,
       type AS project_type, status AS project_status, clientid AS client_id, unitid AS business_unit_id,
       planned_start_date, planned_end_date, actual_start_date, actual_end_date, planned_hours,
       estimated_budget, progress AS project_progress
FROM project
