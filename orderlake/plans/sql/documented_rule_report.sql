-- The documented four rules over all batch rows.
WITH checked AS (
  SELECT file_name,
         CASE WHEN order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_id END AS order_id,
         CASE WHEN amount IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE amount END AS amount,
         CASE WHEN city IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE city END AS city,
         restaurant, "timestamp"
  FROM batch_orders
)
SELECT 'expect_column_values_to_not_be_null' AS rule, 'order_id' AS column_name, count(*) AS element_count, count(*) FILTER (WHERE order_id IS NULL) AS missing_count, count(*) FILTER (WHERE order_id IS NULL) AS unexpected_count, count(*) FILTER (WHERE order_id IS NULL) = 0 AS success FROM checked
UNION ALL
SELECT 'expect_column_values_to_be_positive' AS rule, 'amount' AS column_name, count(*) AS element_count, count(*) FILTER (WHERE amount IS NULL) AS missing_count, count(*) FILTER (WHERE amount IS NOT NULL AND NOT coalesce((CASE WHEN regexp_matches(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DOUBLE) END) > 0, false)) AS unexpected_count, count(*) FILTER (WHERE amount IS NOT NULL AND NOT coalesce((CASE WHEN regexp_matches(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DOUBLE) END) > 0, false)) = 0 AS success FROM checked
UNION ALL
SELECT 'expect_column_values_to_be_in_set' AS rule, 'restaurant' AS column_name, count(*) AS element_count, count(*) FILTER (WHERE restaurant IS NULL) AS missing_count, count(*) FILTER (WHERE restaurant IS NOT NULL AND restaurant NOT IN (SELECT restaurant FROM stores WHERE restaurant IS NOT NULL)) AS unexpected_count, count(*) FILTER (WHERE restaurant IS NOT NULL AND restaurant NOT IN (SELECT restaurant FROM stores WHERE restaurant IS NOT NULL)) = 0 AS success FROM checked
UNION ALL
SELECT 'expect_column_values_to_match_iso8601' AS rule, 'timestamp' AS column_name, count(*) AS element_count, count(*) FILTER (WHERE "timestamp" IS NULL) AS missing_count, count(*) FILTER (WHERE "timestamp" IS NOT NULL AND NOT (regexp_matches("timestamp", '^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,9})?(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?$') AND TRY_CAST(replace(substr("timestamp", 1, 19), 'T', ' ') AS TIMESTAMP) IS NOT NULL)) AS unexpected_count, count(*) FILTER (WHERE "timestamp" IS NOT NULL AND NOT (regexp_matches("timestamp", '^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,9})?(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?$') AND TRY_CAST(replace(substr("timestamp", 1, 19), 'T', ' ') AS TIMESTAMP) IS NOT NULL)) = 0 AS success FROM checked
