-- The keyed rows of records with a doctor.
-- uses: assign_surrogate_keys
SELECT record_id, facility_code, facility_name, day, service_type, service_name, number_of_doctors,
       COLUMNS('_key$')
FROM assign_surrogate_keys JOIN clean_records USING (record_id)
WHERE number_of_doctors > 0
