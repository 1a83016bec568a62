-- Stores numbered by revenue, highest first, ties by store id, nulls last.
WITH perf AS (
  SELECT store_id, count(*) AS total_orders, COALESCE(CAST(SUM(TRY_CAST(amount AS DECIMAL(18,4))) AS DOUBLE) + SUM(CASE WHEN TRY_CAST(amount AS DECIMAL(18,4)) IS NULL THEN amount END), CAST(SUM(TRY_CAST(amount AS DECIMAL(18,4))) AS DOUBLE), SUM(CASE WHEN TRY_CAST(amount AS DECIMAL(18,4)) IS NULL THEN amount END)) AS revenue,
         COALESCE(CAST(SUM(TRY_CAST(amount AS DECIMAL(18,4))) AS DOUBLE) + SUM(CASE WHEN TRY_CAST(amount AS DECIMAL(18,4)) IS NULL THEN amount END), CAST(SUM(TRY_CAST(amount AS DECIMAL(18,4))) AS DOUBLE), SUM(CASE WHEN TRY_CAST(amount AS DECIMAL(18,4)) IS NULL THEN amount END)) / nullif(count(amount), 0) AS avg_ticket
  FROM lake_orders GROUP BY store_id)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, store_id ASC NULLS LAST) AS INTEGER) AS position,
       store_id, total_orders, revenue, avg_ticket
FROM perf
