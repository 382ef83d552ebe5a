-- The first normal form with all six keys.
-- uses: first_normal_form, keyed_records, dim_operational_day, dim_specialized_services
SELECT record_id, n.day, n.service_type, n.service_name,
       institution_key, loc_key, contacts_key, do_key, cs_key, ss_key
FROM first_normal_form AS n
JOIN keyed_records USING (record_id)
JOIN dim_operational_day AS d ON n.day IS NOT DISTINCT FROM d.day
JOIN dim_specialized_services AS s ON n.service_name IS NOT DISTINCT FROM s.service_name
