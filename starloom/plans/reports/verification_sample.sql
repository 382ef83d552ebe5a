-- The first twentieth of each stratum, in the order of a hash.
-- uses: facilities
SELECT facility_code, state, facility_level, count(*) OVER stratum AS stratum_size,
       stratum_size / ceil(stratum_size / 20) AS weight
FROM facilities
WINDOW stratum AS (PARTITION BY state, facility_level)
QUALIFY row_number() OVER (stratum ORDER BY sha256('visit:' || facility_code))
        <= ceil(stratum_size / 20)
