-- Sequence-keyed clients.
SELECT row_number() OVER (ORDER BY clientid) AS client_key, clientid AS client_id, client_name,
       locationid AS location_id, phone_number, email
FROM client
