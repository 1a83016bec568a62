-- Each distinct city text title-cased per space-separated word.
SELECT city_raw,
       array_to_string(list_transform(string_split(city_raw, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS city
FROM (SELECT DISTINCT city AS city_raw FROM batch_orders)
