-- Per load: rows, distinct rows (all columns equal, nulls equal), duplicates,
-- and the load a -rerun copy repeats.
WITH all_rows AS (
    SELECT input_source, load_id, count(*) AS row_count
    FROM lake_orders GROUP BY input_source, load_id
),
distinct_rows AS (
    SELECT input_source, load_id, count(*) AS distinct_rows
    FROM (SELECT DISTINCT * FROM lake_orders) GROUP BY input_source, load_id
)
SELECT a.input_source, a.load_id, a.row_count, d.distinct_rows,
       a.row_count - d.distinct_rows AS duplicate_rows,
       CASE WHEN a.load_id LIKE '%-rerun' THEN regexp_replace(a.load_id, '-rerun$', '') END AS rerun_of
FROM all_rows a JOIN distinct_rows d
  ON a.input_source IS NOT DISTINCT FROM d.input_source AND a.load_id IS NOT DISTINCT FROM d.load_id
