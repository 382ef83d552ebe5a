-- The fact of the star over order lines.
SELECT DISTINCT
       dense_rank() OVER (ORDER BY c_name NULLS FIRST, c_mktsegment NULLS FIRST) AS customer_key,
       dense_rank() OVER (ORDER BY p_brand NULLS FIRST, p_type NULLS FIRST, p_size NULLS FIRST)
           AS product_key,
       dense_rank() OVER (ORDER BY l_returnflag NULLS FIRST, l_linestatus NULLS FIRST) AS status_key,
       dense_rank() OVER (ORDER BY nullif(word, '') NULLS FIRST) AS word_key,
       l_quantity
FROM (
    SELECT *, unnest(string_split(coalesce(p_name, ''), ' ')) AS word
    FROM lineitem
    LEFT JOIN orders ON l_orderkey = o_orderkey
    LEFT JOIN customer ON o_custkey = c_custkey
    LEFT JOIN part ON l_partkey = p_partkey)
