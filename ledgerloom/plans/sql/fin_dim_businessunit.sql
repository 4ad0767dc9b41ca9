-- Hash-keyed business units.
SELECT md5(CAST(businessunitid AS VARCHAR)) AS business_unit_key, businessunitid AS business_unit_id,
       business_unit_name AS bu_name
FROM businessunit
