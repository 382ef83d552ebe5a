-- Fetches and the captures that follow them within 15 minutes.
SELECT fetch_id, capture_id, coalesce(f.search_id, c.search_id) AS search_id,
       coalesce(f.page_no, c.page_no) AS page_no, epoch(captured_at - fetched_at) AS delay_seconds
FROM (SELECT DISTINCT * EXCLUDE html FROM listing_pages WHERE http_status = 200) AS f
FULL JOIN (SELECT DISTINCT * EXCLUDE html FROM detail_pages) AS c
       ON f.search_id = c.search_id AND f.page_no = c.page_no
      AND captured_at BETWEEN fetched_at AND fetched_at + INTERVAL 15 MINUTES
