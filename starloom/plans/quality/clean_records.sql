-- Each record once, cleaned and typed.
WITH texts AS (
    SELECT record_id, round_no, scraped_at,
           nullif(nullif(COLUMNS(* EXCLUDE (record_id, search_id, round_no, scraped_at, landed_at)),
                         ''), '[]')
    FROM (
        SELECT DISTINCT * REPLACE (
            CASE WHEN phone_number = '' OR contains(phone_number, '-') THEN phone_number
                 ELSE phone_number[1:4] || '-' || phone_number[5:7] || '-' || phone_number[8:]
            END AS phone_number,
            nullif(nullif(state_unique_id, 'LAGOS'), '+23401') AS state_unique_id,
            nullif(nullif(postal_address, 'LAGOS'), '+23401') AS postal_address)
        FROM facility_records))
SELECT record_id, round_no, scraped_at, facility_code,
       TRY_CAST(regexp_extract(state_unique_id, '^[[:space:]]*([+-]?\d+)(\.\d+)?[[:space:]]*$', 1)
                AS INTEGER) AS state_unique_id,
       registration_no, facility_name, alternate_name,
       CASE WHEN NOT contains(start_date, '0000-') THEN try_strptime(
           regexp_extract(start_date, '^[[:space:]]*(\d{4}-\d\d-\d\d)[[:space:]]*$', 1), '%Y-%m-%d')
       END AS start_date,
       COLUMNS('^(ownership|facility_level).*|_of_operation$'),
       state, lga, ward, physical_location, postal_address,
       TRY_CAST(regexp_extract(COLUMNS('itude$'), '^[[:space:]]*([+-]?\d+(\.\d+)?)[[:space:]]*$', 1)
                AS DOUBLE),
       phone_number, alternate_number, email_address, website,
       COLUMNS('_status$|(patient|medical|surgical|og|pediatrics|dental|sc)_services$'),
       TRY_CAST(regexp_extract(COLUMNS('_beds$'), '^[[:space:]]*([+-]?\d+)(\.\d+)?[[:space:]]*$', 1)
                AS INTEGER),
       COLUMNS('^(onsite|mortuary|ambulance)_'),
       TRY_CAST(regexp_extract(COLUMNS('^number'), '^[[:space:]]*([+-]?\d+)(\.\d+)?[[:space:]]*$', 1)
                AS INTEGER)
FROM texts
