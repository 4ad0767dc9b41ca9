-- Time entries whose date does not parse, with raw date and update text.
SELECT recordid AS record_id, date AS raw_date, last_update FROM consultantdeliverable WHERE CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END IS NULL
