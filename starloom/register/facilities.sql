-- Each facility's newest record, without negative counts.
-- uses: clean_records
SELECT COLUMNS(lambda name: NOT contains(name, 'number_of')),
       CASE WHEN COLUMNS('number_of') >= 0 THEN COLUMNS('number_of') END,
       abs(longitude) <= 180 AND abs(latitude) <= 90 AND (longitude <> 0 OR latitude <> 0)
           AS is_located,
       regexp_replace(lower(facility_name), '[^\p{L}\p{Nd}]', '', 'g') AS name_key
FROM clean_records
WHERE facility_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY facility_code ORDER BY scraped_at DESC, record_id DESC) = 1
