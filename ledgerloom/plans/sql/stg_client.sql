-- Staged clients with location state and city; unknown locations kept with NULLs.
WITH loc AS (
    SELECT CAST(n.n_nationkey AS BIGINT) AS location_id, r.r_name AS state, n.n_name AS city
    FROM nation n LEFT JOIN region r ON n.n_regionkey = r.r_regionkey
)
SELECT c.clientid AS client_id, c.client_name, c.locationid AS location_id, l.state, l.city,
       c.phone_number AS phone, c.email, CASE WHEN regexp_matches(trim(c.last_update), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(trim(c.last_update), '%Y-%m-%d %H:%M:%S') WHEN regexp_matches(trim(c.last_update), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(CAST(try_strptime(trim(c.last_update), '%Y-%m-%d') AS DATE) AS TIMESTAMP) END AS last_update_ts
FROM client c LEFT JOIN loc l ON c.locationid = l.location_id
