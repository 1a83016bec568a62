-- Rows per export file.
SELECT file_name, count(*) AS row_count FROM batch_orders GROUP BY file_name
