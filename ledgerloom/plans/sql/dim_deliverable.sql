-- Sequence-keyed deliverables; dates stay as source text.
SELECT row_number() OVER (ORDER BY deliverableid) AS deliverable_key, deliverableid AS deliverable_id,
       projectid AS project_id, name AS deliverable_name, status AS deliverable_status, planned_start_date,
       actual_start_date, due_date, submission_date, invoiced_date, planned_hours, price,
       progress AS deliverable_progress
FROM deliverable
