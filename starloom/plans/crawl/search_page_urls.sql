-- The link of every planned result page.
SELECT search_id, page_no::INTEGER AS page_no, round_no, base_link || page_no || '#' AS url
FROM (SELECT *, unnest(generate_series(1, page_count)) AS page_no FROM crawl_searches)
