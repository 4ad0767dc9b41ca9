-- Hash-keyed titles with the name-derived level.
SELECT md5(titleid) AS title_key, titleid AS title_id, title_name, CASE title_name WHEN 'Junior Consultant' THEN 1 WHEN 'Consultant' THEN 2
           WHEN 'Senior Consultant' THEN 3 WHEN 'Lead Consultant' THEN 4
           WHEN 'Project Manager' THEN 5 WHEN 'Vice President' THEN 6 END AS title_level
FROM title
