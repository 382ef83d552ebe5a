-- Lists of services for which none of the needed staff is reported.
-- uses: operating_facilities, service_items
SELECT facility_code, field_name, state, count(DISTINCT service_name)::INTEGER AS services,
       if(list_count(needed) = len(needed), 'no_staff', 'not_reported') AS finding
FROM (
    SELECT *, CASE field_name
        WHEN 'surgical_services' THEN [number_of_doctors]
        WHEN 'dental_services' THEN [number_of_dentists, number_of_dt]
        WHEN 'og_services' THEN [number_of_doctors, number_of_midwifes, number_of_nm] END AS needed
    FROM operating_facilities JOIN service_items USING (record_id))
WHERE service_name IS NOT NULL AND needed IS NOT NULL AND coalesce(list_max(needed), 0) = 0
GROUP BY ALL
