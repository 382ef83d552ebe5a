-- State totals of each code's newest record as of every month's end.
-- uses: clean_records
WITH standing AS (
    FROM (SELECT DISTINCT date_trunc('month', scraped_at)::DATE AS month_start FROM clean_records)
    JOIN clean_records ON scraped_at < month_start + INTERVAL 1 MONTH AND facility_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY month_start, facility_code
                               ORDER BY scraped_at DESC, record_id DESC) = 1)
SELECT month_start, state, count(*) AS facilities,
       sum(greatest(number_of_doctors, 0))::BIGINT AS doctors,
       sum(greatest(total_number_of_beds, 0))::BIGINT AS beds,
       count(*) FILTER (scraped_at < month_start) AS carried_forward,
       doctors - lag(doctors) OVER (PARTITION BY state ORDER BY month_start) AS doctors_change
FROM standing GROUP BY month_start, state
