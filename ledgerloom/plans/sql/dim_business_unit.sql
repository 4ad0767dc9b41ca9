-- Sequence-keyed business units.
SELECT row_number() OVER (ORDER BY businessunitid) AS business_unit_key, businessunitid AS business_unit_id,
       business_unit_name
FROM businessunit
