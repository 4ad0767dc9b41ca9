-- Source rows dropped by staging for an unparsable date.
SELECT 'consultantdeliverable' AS source_table, recordid AS record_id, date AS raw_date
FROM consultantdeliverable WHERE CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END IS NULL
UNION ALL
SELECT 'projectexpense', recordid, date FROM projectexpense WHERE CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END IS NULL
UNION ALL
SELECT 'payroll', recordid, payment_date FROM payroll WHERE CASE WHEN regexp_matches(trim(payment_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(payment_date), 1, 10), '%Y-%m-%d') AS DATE) END IS NULL
