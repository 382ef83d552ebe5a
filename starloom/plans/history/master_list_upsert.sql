-- Each code's newest record, with how often and how recently the code was seen.
-- uses: clean_records
SELECT facility_code, record_id, scraped_at, facility_name, state, lga, operation_status,
       number_of_doctors, min(scraped_at) OVER code AS first_seen_at, count(*) OVER code AS sightings,
       (SELECT max(round_no) FROM clean_records) - max(round_no) OVER code >= 2 AS is_delisted
FROM clean_records
WHERE facility_code IS NOT NULL
WINDOW code AS (PARTITION BY facility_code)
QUALIFY row_number() OVER (PARTITION BY facility_code ORDER BY scraped_at DESC, record_id DESC) = 1
