-- Rows, earliest stamp and distinct order ids per load.
SELECT input_source, load_id, count(*) AS row_count, min(processed_at) AS processed_at,
       count(DISTINCT order_id) AS distinct_orders
FROM lake_orders
GROUP BY input_source, load_id
