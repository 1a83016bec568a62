-- Orders per event-time minute; null times left out.
SELECT date_trunc('minute', "timestamp") AS minute_start, count(*) AS total_orders
FROM lake_orders
WHERE "timestamp" IS NOT NULL
GROUP BY 1
