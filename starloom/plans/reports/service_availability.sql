-- The providers of each service per state.
-- uses: operating_facilities, service_items
SELECT state, service_type, service_name, count(DISTINCT facility_code) AS providers,
       count(DISTINCT facility_code) FILTER (number_of_doctors > 0) AS providers_with_doctor,
       count(DISTINCT lga) AS lgas, providers / max(in_state) AS provider_share
FROM (SELECT *, count(*) OVER (PARTITION BY state) AS in_state FROM operating_facilities)
JOIN service_items USING (record_id)
WHERE service_name IS NOT NULL
GROUP BY state, service_type, service_name
