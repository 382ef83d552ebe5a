-- The facilities that are in operation.
-- uses: facilities
SELECT * FROM facilities WHERE operation_status = 'Operational'
