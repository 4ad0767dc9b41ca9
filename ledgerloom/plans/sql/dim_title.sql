-- Sequence-keyed titles with the rank read from the id.
SELECT row_number() OVER (ORDER BY titleid) AS title_key, titleid AS title_id, title_name,
       TRY_CAST(substr(titleid, 2) AS INTEGER) AS level_rank
FROM title
