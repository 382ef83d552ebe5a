-- Members ranked by the crawl that first showed them, and then in sort order.
-- uses: keyed_records
SELECT record_id, round_no, dense_rank() OVER (ORDER BY COLUMNS('_key$'))::INTEGER
FROM (SELECT record_id, round_no,
             [min(round_no) OVER (PARTITION BY COLUMNS('_key$')), COLUMNS('_key$')]
      FROM keyed_records)
