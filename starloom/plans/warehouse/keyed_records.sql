-- Each cleaned record with the ranks of its institution, location, contacts and common services.
-- uses: clean_records
SELECT *,
       dense_rank() OVER (ORDER BY
           facility_code NULLS FIRST, facility_name NULLS FIRST, registration_no NULLS FIRST,
           alternate_name NULLS FIRST, start_date NULLS FIRST, ownership NULLS FIRST,
           ownership_type NULLS FIRST, facility_level NULLS FIRST,
           facility_level_option NULLS FIRST, hours_of_operation NULLS FIRST,
           operation_status NULLS FIRST, registration_status NULLS FIRST,
           license_status NULLS FIRST)::INTEGER AS institution_key,
       dense_rank() OVER (ORDER BY
           state NULLS FIRST, state_unique_id NULLS FIRST, lga NULLS FIRST, ward NULLS FIRST,
           physical_location NULLS FIRST, postal_address NULLS FIRST, longitude NULLS FIRST,
           latitude NULLS FIRST)::INTEGER AS loc_key,
       dense_rank() OVER (ORDER BY
           phone_number NULLS FIRST, alternate_number NULLS FIRST, email_address NULLS FIRST,
           website NULLS FIRST)::INTEGER AS contacts_key,
       dense_rank() OVER (ORDER BY
           out_patient_services NULLS FIRST, in_patient_services NULLS FIRST,
           onsite_laboratory NULLS FIRST, onsite_imaging NULLS FIRST, onsite_pharmacy NULLS FIRST,
           mortuary_services NULLS FIRST, ambulance_services NULLS FIRST)::INTEGER AS cs_key
FROM clean_records
