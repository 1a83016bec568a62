-- Records, payload bytes and first and last arrival per UTC arrival date.
SELECT CAST(timezone('UTC', arrival_ts) AS DATE) AS landing_date, count(*) AS records,
       CAST(sum(octet_length(encode(data))) AS BIGINT) AS payload_bytes,
       min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM stream_records
GROUP BY 1
