-- The uploads under names of their own, so that none supersedes another.
SELECT * REPLACE (file_id::VARCHAR AS file_name) FROM csv_files
