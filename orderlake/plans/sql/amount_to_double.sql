-- Each distinct amount text and its double value.
SELECT amount_raw, CASE WHEN regexp_matches(regexp_replace(amount_raw, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(regexp_replace(amount_raw, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(amount_raw, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS amount
FROM (SELECT DISTINCT amount AS amount_raw FROM batch_orders)
