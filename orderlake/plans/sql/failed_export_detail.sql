-- Every unexpected value of each failed export and rule, as written.
WITH checked AS (
  SELECT file_name, order_id AS raw_order_id, amount AS raw_amount, city AS raw_city,
         CASE WHEN order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_id END AS order_id,
         CASE WHEN amount IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE amount END AS amount,
         CASE WHEN city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE city END AS city
  FROM batch_orders
), hits AS (
  SELECT file_name, 'expect_column_values_to_not_be_null' AS rule, 'order_id' AS column_name, raw_order_id AS value FROM checked WHERE order_id IS NULL
  UNION ALL
  SELECT file_name, 'expect_column_values_to_be_between', 'amount', raw_amount FROM checked WHERE amount IS NOT NULL AND NOT coalesce((CASE WHEN regexp_matches(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DOUBLE) END) BETWEEN 0.01 AND 1000, false)
  UNION ALL
  SELECT file_name, 'expect_column_values_to_be_in_set', 'city', raw_city FROM checked WHERE city IS NOT NULL AND city NOT IN ('New York', 'new york', 'NY', 'Chicago', 'chicago', 'San Francisco', 'Austin', 'Seattle', 'Miami')
)
SELECT file_name, rule, column_name, value, count(*) AS unexpected_rows FROM hits GROUP BY ALL
