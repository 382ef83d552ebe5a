-- By brute force, the distance from every located facility to every located ward.
-- uses: facilities, located_wards
SELECT facility_code, record_id, operation_status = 'Operational' AS is_operating,
       number_of_doctors, ward_id, population,
       2 * 6371 * asin(sqrt(sin(radians(f.latitude - w.latitude) / 2) ^ 2
           + cos(radians(f.latitude)) * cos(radians(w.latitude))
           * sin(radians(f.longitude - w.longitude) / 2) ^ 2)) AS km
FROM facilities AS f JOIN located_wards AS w ON f.is_located
