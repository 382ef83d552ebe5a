-- Every fact row with readable values.
-- uses: uploaded_star
SELECT institution_key, facility_code, facility_name, facility_level, state, lga, ward,
       phone_number, day, in_patient_services, service_name, total_number_of_beds, number_of_doctors
FROM uploaded_star
