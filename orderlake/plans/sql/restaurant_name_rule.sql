-- Restaurants not named in the store list.
WITH checked AS (
  SELECT file_name,
         CASE WHEN order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_id END AS order_id,
         CASE WHEN amount IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE amount END AS amount,
         CASE WHEN city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE city END AS city,
         restaurant, "timestamp"
  FROM batch_orders
)
SELECT 'expect_column_values_to_be_in_set' AS rule, 'restaurant' AS column_name, count(*) AS element_count, count(*) FILTER (WHERE restaurant IS NULL) AS missing_count, count(*) FILTER (WHERE restaurant IS NOT NULL AND restaurant NOT IN (SELECT restaurant FROM stores WHERE restaurant IS NOT NULL)) AS unexpected_count, count(*) FILTER (WHERE restaurant IS NOT NULL AND restaurant NOT IN (SELECT restaurant FROM stores WHERE restaurant IS NOT NULL)) = 0 AS success
FROM checked
