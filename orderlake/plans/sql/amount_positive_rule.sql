-- Amounts that are not finite numbers above zero.
WITH checked AS (
  SELECT file_name,
         CASE WHEN order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_id END AS order_id,
         CASE WHEN amount IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE amount END AS amount,
         CASE WHEN city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE city END AS city,
         restaurant, "timestamp"
  FROM batch_orders
)
SELECT 'expect_column_values_to_be_positive' AS rule, 'amount' AS column_name, count(*) AS element_count, count(*) FILTER (WHERE amount IS NULL) AS missing_count, count(*) FILTER (WHERE amount IS NOT NULL AND NOT coalesce((CASE WHEN regexp_matches(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DOUBLE) END) > 0, false)) AS unexpected_count, count(*) FILTER (WHERE amount IS NOT NULL AND NOT coalesce((CASE WHEN regexp_matches(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DOUBLE) END) > 0, false)) = 0 AS success
FROM checked
