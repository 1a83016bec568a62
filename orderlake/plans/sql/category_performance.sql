-- Orders, revenue and average ticket per category; null is its own group.
SELECT category,
       count(*) AS total_orders,
       COALESCE(CAST(SUM(TRY_CAST(amount AS DECIMAL(18,4))) AS DOUBLE) + SUM(CASE WHEN TRY_CAST(amount AS DECIMAL(18,4)) IS NULL THEN amount END), CAST(SUM(TRY_CAST(amount AS DECIMAL(18,4))) AS DOUBLE), SUM(CASE WHEN TRY_CAST(amount AS DECIMAL(18,4)) IS NULL THEN amount END)) AS revenue,
       COALESCE(CAST(SUM(TRY_CAST(amount AS DECIMAL(18,4))) AS DOUBLE) + SUM(CASE WHEN TRY_CAST(amount AS DECIMAL(18,4)) IS NULL THEN amount END), CAST(SUM(TRY_CAST(amount AS DECIMAL(18,4))) AS DOUBLE), SUM(CASE WHEN TRY_CAST(amount AS DECIMAL(18,4)) IS NULL THEN amount END)) / nullif(count(amount), 0) AS avg_ticket
FROM lake_orders
GROUP BY category
