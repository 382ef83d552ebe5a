-- The locations, by rank.
-- uses: keyed_records
SELECT DISTINCT loc_key, state, state_unique_id, lga, ward, physical_location, postal_address,
       longitude, latitude
FROM keyed_records ORDER BY loc_key
