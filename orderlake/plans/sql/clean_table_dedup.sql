-- Clean rows once per load: a load_id ending in -rerun is dropped when the load
-- it repeats (same input_source, id without the suffix) is present; exact
-- repeated rows are kept once.
WITH loads AS (SELECT DISTINCT input_source, load_id FROM lake_orders)
SELECT DISTINCT *
FROM lake_orders o
WHERE NOT (o.load_id LIKE '%-rerun'
           AND EXISTS (SELECT 1 FROM loads l
                       WHERE l.input_source = o.input_source
                         AND l.load_id = regexp_replace(o.load_id, '-rerun$', '')))
