-- Counts far above their level's upper quartile.
-- uses: facility_counts
SELECT facility_code, field_name, facility_level, stated_count,
       q3 + 10 * greatest(1, q3 - q1) AS upper_limit
FROM (SELECT *, quantile_cont(stated_count, 0.25) OVER peers AS q1,
             quantile_cont(stated_count, 0.75) OVER peers AS q3
      FROM facility_counts WINDOW peers AS (PARTITION BY facility_level, field_name))
WHERE stated_count > upper_limit
