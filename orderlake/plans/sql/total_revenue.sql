-- Orders and revenue over every row of the clean table.
SELECT count(*) AS total_orders, COALESCE(CAST(SUM(TRY_CAST(amount AS DECIMAL(18,4))) AS DOUBLE) + SUM(CASE WHEN TRY_CAST(amount AS DECIMAL(18,4)) IS NULL THEN amount END), CAST(SUM(TRY_CAST(amount AS DECIMAL(18,4))) AS DOUBLE), SUM(CASE WHEN TRY_CAST(amount AS DECIMAL(18,4)) IS NULL THEN amount END)) AS revenue FROM lake_orders
