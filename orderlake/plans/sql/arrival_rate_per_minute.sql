-- Records, shards and payload bytes per arrival minute.
SELECT to_timestamp(floor(epoch(arrival_ts) / 60) * 60) AS arrival_minute, count(*) AS records,
       count(DISTINCT shard_id) AS shards, CAST(sum(octet_length(encode(data))) AS BIGINT) AS payload_bytes
FROM stream_records
GROUP BY 1
