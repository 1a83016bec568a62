-- Per export: passed when no rule of the three fails, with the failing rule names sorted.
WITH checked AS (
  SELECT file_name,
         CASE WHEN order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_id END AS order_id,
         CASE WHEN amount IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE amount END AS amount,
         CASE WHEN city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE city END AS city,
         restaurant, "timestamp"
  FROM batch_orders
), per_file AS (
  SELECT file_name,
         count(*) FILTER (WHERE order_id IS NULL) AS u1,
         count(*) FILTER (WHERE amount IS NOT NULL AND NOT coalesce((CASE WHEN regexp_matches(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DOUBLE) END) BETWEEN 0.01 AND 1000, false)) AS u2,
         count(*) FILTER (WHERE city IS NOT NULL AND city NOT IN ('New York', 'new york', 'NY', 'Chicago', 'chicago', 'San Francisco', 'Austin', 'Seattle', 'Miami')) AS u3
  FROM checked GROUP BY file_name)
SELECT file_name, u1 + u2 + u3 = 0 AS passed,
       list_sort(list_filter(['expect_column_values_to_not_be_null', 'expect_column_values_to_be_between', 'expect_column_values_to_be_in_set'],
                             lambda r, i: [u1, u2, u3][i] > 0)) AS failed_rules
FROM per_file
