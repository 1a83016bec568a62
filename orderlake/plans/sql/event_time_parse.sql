-- Each distinct event-time text as a UTC timestamp without zone.
WITH raw AS (SELECT DISTINCT "timestamp" AS timestamp_raw FROM batch_orders),
parts AS (
  SELECT timestamp_raw,
         regexp_matches(timestamp_raw, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?$') AS ok,
         TRY_CAST(replace(substr(timestamp_raw, 1, 19), 'T', ' ') AS TIMESTAMP) AS wall,
         rpad(regexp_extract(timestamp_raw, '^.{19}\.([0-9]+)', 1), 6, '0') AS frac,
         regexp_extract(timestamp_raw, '([+-])([0-9]{2}):([0-9]{2})$', 0) AS zone
  FROM raw)
SELECT timestamp_raw,
       CASE WHEN ok AND wall IS NOT NULL THEN
         wall + to_microseconds(CAST(frac AS BIGINT))
              - to_minutes(CASE WHEN zone = '' THEN 0
                                ELSE (CASE WHEN substr(zone, 1, 1) = '-' THEN -1 ELSE 1 END)
                                     * (CAST(substr(zone, 2, 2) AS INTEGER) * 60 + CAST(substr(zone, 5, 2) AS INTEGER)) END)
       END AS ts
FROM parts
