-- One location per nation: the nation is the city, its region the state.
SELECT CAST(n.n_nationkey AS BIGINT) AS location_id, r.r_name AS state, n.n_name AS city
    FROM nation n LEFT JOIN region r ON n.n_regionkey = r.r_regionkey
