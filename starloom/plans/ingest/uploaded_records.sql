-- The good records of the latest uploads, in the shape of the table of scraped records.
-- uses: csv_file_validation
SELECT (file_id << 32) + record_no AS record_id, 0 AS search_id, 0 AS round_no,
       NULL::TIMESTAMP AS scraped_at, NULL::TIMESTAMP AS landed_at,
       fields[1] AS facility_code, fields[2] AS state_unique_id, fields[3] AS registration_no,
       fields[4] AS facility_name, fields[5] AS alternate_name, fields[6] AS start_date,
       fields[7] AS ownership, fields[8] AS ownership_type, fields[9] AS facility_level,
       fields[10] AS facility_level_option, fields[11] AS days_of_operation,
       fields[12] AS hours_of_operation, fields[13] AS state, fields[14] AS lga, fields[15] AS ward,
       fields[16] AS physical_location, fields[17] AS postal_address, fields[18] AS longitude,
       fields[19] AS latitude, fields[20] AS phone_number, fields[21] AS alternate_number,
       fields[22] AS email_address, fields[23] AS website, fields[24] AS operation_status,
       fields[25] AS registration_status, fields[26] AS license_status,
       fields[27] AS out_patient_services, fields[28] AS in_patient_services,
       fields[29] AS medical_services, fields[30] AS surgical_services, fields[31] AS og_services,
       fields[32] AS pediatrics_services, fields[33] AS dental_services, fields[34] AS sc_services,
       fields[35] AS total_number_of_beds, fields[36] AS onsite_laboratory,
       fields[37] AS onsite_imaging, fields[38] AS onsite_pharmacy, fields[39] AS mortuary_services,
       fields[40] AS ambulance_services, fields[41] AS number_of_doctors,
       fields[42] AS number_of_pharmacists, fields[43] AS number_of_pt,
       fields[44] AS number_of_dentists, fields[45] AS number_of_dt, fields[46] AS number_of_nurses,
       fields[47] AS number_of_midwifes, fields[48] AS number_of_nm, fields[49] AS number_of_lt,
       fields[50] AS number_of_ls, fields[51] AS number_of_himo, fields[52] AS number_of_cho,
       fields[53] AS number_of_chew, fields[54] AS number_of_jchew, fields[55] AS number_of_eho,
       fields[56] AS number_of_ha
FROM csv_records JOIN csv_file_validation USING (file_id)
WHERE is_good AND is_latest
