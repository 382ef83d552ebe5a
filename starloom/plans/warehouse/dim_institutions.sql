-- The institutions, by rank.
-- uses: keyed_records
SELECT DISTINCT institution_key, facility_code, facility_name, registration_no, alternate_name,
       start_date, COLUMNS('^(ownership|facility_level|hours)|_status$')
FROM keyed_records ORDER BY institution_key
