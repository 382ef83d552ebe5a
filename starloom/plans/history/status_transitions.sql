-- The steps between runs of equal statuses.
-- uses: clean_records
WITH runs AS (
    FROM (SELECT facility_code, scraped_at, record_id, COLUMNS('_status$') FROM clean_records
          WHERE facility_code IS NOT NULL)
    UNPIVOT (status FOR field_name IN (COLUMNS('_status$')))
    QUALIFY status IS DISTINCT FROM
            lag(status) OVER (PARTITION BY facility_code, field_name ORDER BY scraped_at, record_id)
), steps AS (
    SELECT *, lag(status) OVER timeline AS from_status,
           epoch(scraped_at - lag(scraped_at) OVER timeline) / 86400 AS stay
    FROM runs
    WINDOW timeline AS (PARTITION BY facility_code, field_name ORDER BY scraped_at, record_id))
SELECT field_name, from_status, status AS to_status, count(*) AS transitions,
       count(DISTINCT facility_code) AS facilities, avg(stay) AS mean_stay_days
FROM steps WHERE from_status IS NOT NULL GROUP BY ALL
