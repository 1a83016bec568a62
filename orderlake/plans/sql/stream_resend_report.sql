-- Decodable orders (one flat JSON object with a non-empty order_id string)
-- grouped by exact payload; per UTC arrival date of the first copy: payloads,
-- records, extra copies and the longest first-to-last gap in seconds.
WITH good AS (
    SELECT data, arrival_ts
    FROM stream_records
    WHERE json_valid(data)
      AND json_type(data) = 'OBJECT'
      AND NOT EXISTS (SELECT 1 FROM unnest(json_keys(data)) AS k(key)
                      WHERE json_type(data, '$."' || replace(k.key, '"', '\"') || '"') IN ('OBJECT', 'ARRAY'))
      AND json_type(data, '$.order_id') = 'VARCHAR'
      AND json_extract_string(data, '$.order_id') <> ''
),
per_payload AS (
    SELECT data, count(*) AS copies, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
    FROM good GROUP BY data
)
SELECT CAST(timezone('UTC', first_arrival) AS DATE) AS arrival_date,
       count(*) AS payloads,
       sum(copies) AS records,
       sum(copies - 1) AS extra_copies,
       max(epoch_us(last_arrival) - epoch_us(first_arrival)) / 1e6 AS max_gap_seconds
FROM per_payload
GROUP BY 1
