WITH windows AS (
    SELECT timezone('UTC', midnight) AS window_to, timezone('UTC', midnight - INTERVAL 1 DAY) AS window_from
    FROM generate_series(TIMESTAMP '2024-10-03', TIMESTAMP '2025-03-01', INTERVAL 1 DAY) t(midnight)
), s AS (
    SELECT * FROM shop_orders JOIN windows ON closed_at_utc > window_from AND closed_at_utc <= window_to
), a AS (
    SELECT * FROM archived_orders JOIN windows ON closed_at_utc > window_from AND closed_at_utc <= window_to
), measured AS (
    SELECT window_to,
           (SELECT count(*) FROM s WHERE s.window_to = w.window_to) AS source_rows,
           (SELECT coalesce(sum(amount), 0) FROM s WHERE s.window_to = w.window_to)::DECIMAL(38, 6) AS source_amount,
           (SELECT count(*) FROM a WHERE a.window_to = w.window_to) AS archive_rows,
           (SELECT count(DISTINCT order_id) FROM a WHERE a.window_to = w.window_to) AS archive_keys,
           (SELECT coalesce(sum(amount), 0) FROM a WHERE a.window_to = w.window_to)::DECIMAL(38, 6) AS archive_amount,
           (SELECT count(*) FROM s ANTI JOIN a USING (window_to, order_id)
            WHERE s.window_to = w.window_to) AS missing_keys,
           (SELECT count(*) FROM s JOIN shop_order_items USING (order_id)
            WHERE s.window_to = w.window_to) AS source_lines,
           (SELECT count(*)
            FROM (SELECT DISTINCT window_to, order_id FROM a) k JOIN archived_order_items USING (order_id)
            WHERE k.window_to = w.window_to) AS archive_lines
    FROM windows w
)
SELECT *, CASE WHEN source_rows = 0 THEN 'empty' WHEN missing_keys > 0 THEN 'missing_keys'
               WHEN source_amount > archive_amount THEN 'checksum' WHEN archive_lines < source_lines THEN 'children'
               ELSE 'passed' END AS verdict
FROM measured
