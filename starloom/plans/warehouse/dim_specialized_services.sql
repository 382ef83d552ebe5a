-- The service names, by rank, each with the first of its types.
-- uses: service_items
SELECT row_number() OVER (ORDER BY service_name NULLS FIRST)::INTEGER AS ss_key, service_name,
       min(service_type) AS service_type
FROM service_items GROUP BY service_name ORDER BY ss_key
