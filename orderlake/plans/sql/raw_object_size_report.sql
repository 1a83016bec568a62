-- Raw zone files per UTC landing date: counts, empty files, sizes, files above 1 MB.
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landing_date, count(*) AS objects,
       count(*) FILTER (WHERE size_bytes = 0) AS empty_objects,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes, max(size_bytes) AS max_bytes,
       count(*) FILTER (WHERE size_bytes > 1048576) AS over_buffer
FROM raw_objects
GROUP BY 1
