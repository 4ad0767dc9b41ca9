-- Child values without a parent row.
SELECT 'consultantdeliverable.deliverableid' AS relation, deliverableid AS value, count(*) AS child_rows
FROM consultantdeliverable
WHERE deliverableid IS NOT NULL AND deliverableid NOT IN (SELECT deliverableid FROM deliverable WHERE deliverableid IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'consultantdeliverable.consultantid', consultantid, count(*) FROM consultantdeliverable
WHERE consultantid IS NOT NULL AND consultantid NOT IN (SELECT consultantid FROM consultant WHERE consultantid IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'projectexpense.projectid', projectid, count(*) FROM projectexpense
WHERE projectid IS NOT NULL AND projectid NOT IN (SELECT projectid FROM project WHERE projectid IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'deliverable.projectid', projectid, count(*) FROM deliverable
WHERE projectid IS NOT NULL AND projectid NOT IN (SELECT projectid FROM project WHERE projectid IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'project.clientid', CAST(clientid AS VARCHAR), count(*) FROM project
WHERE clientid IS NOT NULL AND clientid NOT IN (SELECT clientid FROM client WHERE clientid IS NOT NULL)
GROUP BY 2
