-- The fact of the uploads, joined to all of its dimensions.
-- uses: uploaded_records as facility_records
-- uses: fact_personnel, dim_institutions, dim_location, dim_contacts, dim_common_services
FROM fact_personnel
JOIN dim_institutions USING (institution_key)
JOIN dim_location USING (loc_key)
JOIN dim_contacts USING (contacts_key)
JOIN dim_operational_day USING (do_key)
JOIN dim_common_services USING (cs_key)
JOIN dim_specialized_services USING (ss_key)
