-- The fact of the uploads, with each row's code, day and service.
-- uses: uploaded_star
SELECT COLUMNS('_key$|number_of'), facility_code, day, service_name FROM uploaded_star
