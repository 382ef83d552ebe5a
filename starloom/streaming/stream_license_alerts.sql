-- The unlicensed records of operating facilities that follow a licensed one.
-- uses: clean_records
SELECT record_id, facility_code, scraped_at, license_status,
       lag(scraped_at) OVER timeline AS last_licensed_at
FROM clean_records
WHERE facility_code IS NOT NULL AND license_status IS NOT NULL
WINDOW timeline AS (PARTITION BY facility_code ORDER BY scraped_at, record_id)
QUALIFY operation_status = 'Operational' AND license_status <> 'Licensed'
    AND lag(license_status) OVER timeline = 'Licensed'
