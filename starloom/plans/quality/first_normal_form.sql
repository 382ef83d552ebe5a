-- Every day of a record with every typed service of it.
-- uses: service_items
SELECT record_id, facility_code, days.item_text AS day, service_type, service_name, number_of_doctors
FROM clean_records
JOIN parse_lists AS days USING (record_id)
JOIN service_items USING (record_id)
WHERE days.field_name = 'days_of_operation'
