-- Hash-keyed clients with state and city.
WITH loc AS (
    SELECT CAST(n.n_nationkey AS BIGINT) AS location_id, r.r_name AS state, n.n_name AS city
    FROM nation n LEFT JOIN region r ON n.n_regionkey = r.r_regionkey
)
SELECT md5(CAST(c.clientid AS VARCHAR)) AS client_key, c.clientid AS client_id, c.client_name,
       l.state, l.city, c.phone_number AS phone, c.email
FROM client c LEFT JOIN loc l ON c.locationid = l.location_id
