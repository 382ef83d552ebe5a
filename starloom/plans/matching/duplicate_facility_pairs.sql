-- Every pair of facilities that is close enough in place and name.
-- uses: facilities
SELECT a.facility_code AS code_a, b.facility_code AS code_b,
       -- DuckDB counts edits in bytes, so other letters are first mapped to unused ASCII ones.
       levenshtein(
           translate(a.name_key, regexp_replace(a.name_key || b.name_key, '[a-z0-9]', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
           translate(b.name_key, regexp_replace(a.name_key || b.name_key, '[a-z0-9]', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ'))::INTEGER AS name_edits,
       2 * 6371 * asin(sqrt(sin(radians(a.latitude - b.latitude) / 2) ^ 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
           * sin(radians(a.longitude - b.longitude) / 2) ^ 2)) AS distance_km
FROM facilities AS a
JOIN facilities AS b ON b.latitude BETWEEN a.latitude - 0.002 AND a.latitude + 0.002
WHERE a.is_located AND b.is_located AND a.name_key <> '' AND b.name_key <> ''
  AND code_a < code_b AND CASE WHEN distance_km <= 0.2 THEN name_edits <= 3 END
