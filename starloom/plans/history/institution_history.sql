-- A version for each change in a facility's institution columns.
-- uses: keyed_records
WITH moments AS (
    FROM keyed_records WHERE facility_code IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY facility_code, scraped_at)
), starts AS (
    FROM moments
    QUALIFY institution_key IS DISTINCT FROM
            lag(institution_key) OVER (PARTITION BY facility_code ORDER BY scraped_at))
SELECT facility_code, row_number() OVER code::INTEGER AS version_no, scraped_at AS valid_from,
       lead(scraped_at) OVER code AS valid_to, valid_to IS NULL AS is_current,
       facility_name, registration_no, alternate_name, start_date,
       COLUMNS('^(ownership|facility_level|hours)|_status$')
FROM starts
WINDOW code AS (PARTITION BY facility_code ORDER BY scraped_at)
