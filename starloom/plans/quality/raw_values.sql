-- One row per record and raw field.
FROM (SELECT DISTINCT * EXCLUDE (search_id, scraped_at, landed_at) FROM facility_records)
UNPIVOT INCLUDE NULLS (raw_value FOR field_name IN (COLUMNS(* EXCLUDE (record_id, round_no))))
