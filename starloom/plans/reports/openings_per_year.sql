-- Openings per year, with running totals.
-- uses: facilities
SELECT *, sum(opened) OVER years::BIGINT AS opened_so_far,
       sum(opened) OVER (years RANGE 4 PRECEDING)::BIGINT AS opened_last_5_years
FROM (SELECT state, ownership, year(start_date)::INTEGER AS start_year, count(*) AS opened
      FROM facilities WHERE start_date <= scraped_at GROUP BY ALL)
WINDOW years AS (PARTITION BY state, ownership ORDER BY start_year)
