-- Services ranked by name and type, and by name alone.
-- uses: service_items
SELECT row_number() OVER (ORDER BY service_name NULLS FIRST, service_type)::INTEGER AS typed_key,
       service_name, service_type,
       dense_rank() OVER (ORDER BY service_name NULLS FIRST)::INTEGER AS ss_key,
       count(DISTINCT record_id) AS records,
       count(*) OVER (PARTITION BY service_name)::INTEGER AS type_count
FROM service_items GROUP BY service_name, service_type
