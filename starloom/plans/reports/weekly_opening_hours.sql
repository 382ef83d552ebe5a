-- Hours per day and per week.
-- uses: facilities, parse_lists
WITH clocks AS (
    SELECT record_id, facility_code, replace(lower(hours_of_operation), ' ', '') AS stated,
           [if(regexp_full_match(clock, '(0?[1-9]|1[0-2])(:\d\d)?[ap]m|\d\d:\d\d'),
               epoch(try_strptime(clock, ['%I%p', '%I:%M%p', '%H:%M'])) / 3600, NULL)
            FOR clock IN regexp_split_to_array(stated, '-|to')] AS times
    FROM facilities
), weeks AS (
    SELECT record_id, count(DISTINCT lower(item_text)) FILTER (
        regexp_full_match(lower(item_text), '(mon|tues|wednes|thurs|fri|satur|sun)day'))::INTEGER
        AS open_days
    FROM parse_lists WHERE field_name = 'days_of_operation' GROUP BY record_id)
SELECT facility_code,
       CASE WHEN stated IN ('24hours', '24hrs') THEN 24
            WHEN len(times) = 2 THEN times[2] - times[1] + if(times[2] > times[1], 0, 24)
       END AS daily_hours,
       open_days, daily_hours * nullif(open_days, 0) AS weekly_hours
FROM clocks JOIN weeks USING (record_id)
