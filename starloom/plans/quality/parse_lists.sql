-- The items of the seven list fields, in order.
-- uses: clean_records
WITH quoted AS (
    SELECT *, regexp_extract_all(list_text, $$(?s)'([^'\\]|\\.)*'|"([^"\\]|\\.)*"$$) AS pieces,
           regexp_replace(
               regexp_replace(list_text, $$(?s)'([^'\\]|\\.)*'|"([^"\\]|\\.)*"$$, '""', 'g'),
               '[\s\v\x{85}\p{Z}]', '', 'g') AS outline
    FROM (SELECT record_id, COLUMNS('^days|^(medical|surgical|og|pediatrics|dental|sc)_')
          FROM clean_records)
    UNPIVOT INCLUDE NULLS (list_text FOR field_name IN (COLUMNS(* EXCLUDE record_id)))
), lists AS (
    SELECT record_id, field_name,
           CASE WHEN NOT contains(list_text, '[') THEN
                    [regexp_replace(piece, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')
                     FOR piece IN string_split(list_text, ',')]
                WHEN regexp_full_match(outline, '\[(""(,"")*)?\]') THEN
                    [regexp_replace(piece[2:-2], $$\\(['"\\])$$, '\1', 'g') FOR piece IN pieces]
           END AS items
    FROM quoted)
SELECT record_id, field_name, generate_subscripts(items, 1)::INTEGER AS item_no,
       nullif(unnest(items), '') AS item_text
FROM lists
UNION ALL
SELECT record_id, field_name, 0, NULL FROM lists WHERE coalesce(len(items), 0) = 0
