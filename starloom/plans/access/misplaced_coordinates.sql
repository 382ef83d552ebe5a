-- The facilities far from their stated ward, with the nearest of all wards.
-- uses: ward_distances
WITH stated AS (
    SELECT facility_code, ward_id AS stated_ward_id,
       2 * 6371 * asin(sqrt(sin(radians(f.latitude - w.latitude) / 2) ^ 2
           + cos(radians(f.latitude)) * cos(radians(w.latitude))
           * sin(radians(f.longitude - w.longitude) / 2) ^ 2)) AS distance_km,
       2 * 6371 * asin(sqrt(sin(radians(s.latitude - w.latitude) / 2) ^ 2
           + cos(radians(s.latitude)) * cos(radians(w.latitude))
           * sin(radians(s.longitude - w.longitude) / 2) ^ 2)) <= 25
           AND abs(s.latitude) <= 90 AS looks_swapped
    FROM facilities AS f
    JOIN (SELECT facility_code, latitude AS longitude, longitude AS latitude FROM facilities) AS s
    USING (facility_code)
    JOIN located_wards AS w ON lower(trim(w.state, ' ')) = lower(trim(f.state, ' '))
                           AND lower(trim(w.lga, ' ')) = lower(trim(f.lga, ' '))
                           AND lower(trim(w.ward, ' ')) = lower(trim(f.ward, ' '))
    WHERE is_located
    QUALIFY ward_id = min(ward_id) OVER (PARTITION BY facility_code))
SELECT facility_code, stated_ward_id, distance_km,
       first(ward_id ORDER BY km, ward_id) AS nearest_ward_id, looks_swapped
FROM stated JOIN ward_distances USING (facility_code)
WHERE distance_km > 25
GROUP BY ALL
