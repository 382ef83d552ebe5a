-- Each ward's nearest and nearby providers per list of services.
-- uses: ward_distances, service_items
SELECT ward_id, field_name, min(km) AS nearest_km,
       count(*) FILTER (km <= 10) AS providers_within_10km
FROM (SELECT ward_id, unnest((SELECT list(field_name) FROM service_types)) AS field_name
      FROM located_wards)
LEFT JOIN (
    FROM ward_distances
    JOIN (SELECT DISTINCT record_id, field_name FROM service_items WHERE service_name IS NOT NULL)
    USING (record_id)
    WHERE is_operating) USING (ward_id, field_name)
GROUP BY ALL
