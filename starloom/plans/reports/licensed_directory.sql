-- Each state's licensed facilities in pages of 20.
-- uses: operating_facilities, service_items
SELECT facility_code, state, (place // 20 + 1)::INTEGER AS page_no,
       (place % 20 + 1)::INTEGER AS slot_no, facility_name, lga, phone_number, services
FROM (SELECT *, row_number() OVER (PARTITION BY state
                                   ORDER BY facility_name NULLS LAST, facility_code) - 1 AS place
      FROM operating_facilities
      WHERE registration_status = 'Registered' AND license_status = 'Licensed')
JOIN (SELECT record_id, string_agg(DISTINCT service_name, '; ' ORDER BY service_name) AS services
      FROM service_items GROUP BY record_id) USING (record_id)
