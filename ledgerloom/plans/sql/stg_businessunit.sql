-- Staged business units: renamed, unchanged.
SELECT businessunitid AS business_unit_id, business_unit_name AS bu_name
FROM businessunit
