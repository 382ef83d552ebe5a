-- Each facility's days and services, weighted to add up to 1.
-- uses: facilities, parse_lists
SELECT *, 1 / count(*) OVER (PARTITION BY facility_code, bridge) AS weight
FROM (
    SELECT DISTINCT facility_code, if(field_name = 'days_of_operation', 'day', 'service') AS bridge,
           item_text AS member_name
    FROM facilities JOIN parse_lists USING (record_id)
    QUALIFY item_text IS NOT NULL OR count(item_text) OVER (PARTITION BY facility_code, bridge) = 0)
