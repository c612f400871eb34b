-- uses: order_line_counts
WITH bounds AS (
    SELECT (SELECT max(high_watermark) FROM batch_log WHERE feed = 'shop_orders' AND status = 'PUBLISHED') AS low,
           (SELECT timezone('UTC', (DATE '2025-07-01' - hot_retention_days)::TIMESTAMP)
            FROM retention_policies WHERE feed = 'shop_orders') AS high
)
SELECT order_id, CASE WHEN closed_at_utc > low AND closed_at_utc <= high THEN 'archive' ELSE 'source' END AS place,
       amount, coalesce(lines, 0) AS line_rows, CASE WHEN low < high THEN high ELSE low END AS watermark
FROM shop_orders LEFT JOIN order_line_counts USING (order_id), bounds
