-- The items of the six service lists, each with the type of its list.
-- uses: parse_lists, service_types
SELECT record_id, field_name, service_type, item_text AS service_name
FROM parse_lists JOIN service_types USING (field_name)
