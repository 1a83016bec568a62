-- Every listed store and every store id the orders name (null included), with
-- orders, revenue and average ticket; listed and open flags from the store list.
WITH perf AS (
    SELECT store_id, count(*) AS total_orders,
           COALESCE(CAST(SUM(TRY_CAST(amount AS DECIMAL(18,4))) AS DOUBLE) + SUM(CASE WHEN TRY_CAST(amount AS DECIMAL(18,4)) IS NULL THEN amount END), CAST(SUM(TRY_CAST(amount AS DECIMAL(18,4))) AS DOUBLE), SUM(CASE WHEN TRY_CAST(amount AS DECIMAL(18,4)) IS NULL THEN amount END)) AS revenue,
           COALESCE(CAST(SUM(TRY_CAST(amount AS DECIMAL(18,4))) AS DOUBLE) + SUM(CASE WHEN TRY_CAST(amount AS DECIMAL(18,4)) IS NULL THEN amount END), CAST(SUM(TRY_CAST(amount AS DECIMAL(18,4))) AS DOUBLE), SUM(CASE WHEN TRY_CAST(amount AS DECIMAL(18,4)) IS NULL THEN amount END)) / nullif(count(amount), 0) AS avg_ticket
    FROM lake_orders GROUP BY store_id
)
SELECT coalesce(p.store_id, s.store_id) AS store_id, s.store_name, s.restaurant, s.city,
       s.store_id IS NOT NULL AS listed,
       s.store_id IS NOT NULL AND s.closed_on IS NULL AS open,
       coalesce(p.total_orders, 0) AS total_orders, p.revenue, p.avg_ticket
FROM perf p FULL OUTER JOIN stores s ON p.store_id = s.store_id
