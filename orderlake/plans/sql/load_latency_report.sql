-- Per load: newest event, earliest stamp and the delay in seconds (event time read as UTC).
SELECT input_source, load_id, count(*) AS rows, max("timestamp") AS newest_event,
       min(processed_at) AS processed_at,
       CAST(epoch_us(min(processed_at)) - epoch_us(max("timestamp")) AS DOUBLE) / 1e6 AS delay_seconds
FROM lake_orders
GROUP BY input_source, load_id
