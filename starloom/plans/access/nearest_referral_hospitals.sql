-- By brute force, each primary facility's three nearest hospitals.
-- uses: operating_facilities
SELECT facility_code,
       row_number() OVER (PARTITION BY facility_code
                          ORDER BY round(distance_km * 1000), hospital_code)::INTEGER AS place,
       hospital_code, distance_km
FROM (
    SELECT p.facility_code, h.facility_code AS hospital_code,
       2 * 6371 * asin(sqrt(sin(radians(p.latitude - h.latitude) / 2) ^ 2
           + cos(radians(p.latitude)) * cos(radians(h.latitude))
           * sin(radians(p.longitude - h.longitude) / 2) ^ 2)) AS distance_km
    FROM operating_facilities AS p
    JOIN operating_facilities AS h
      ON h.is_located AND h.facility_level IN ('Secondary', 'Tertiary') AND h.number_of_doctors > 0
    WHERE p.is_located AND p.facility_level = 'Primary')
QUALIFY place <= 3
