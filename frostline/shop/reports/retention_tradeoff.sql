WITH candidates AS (
    SELECT retention_days, timezone('UTC', (DATE '2025-07-01' - retention_days)::TIMESTAMP) AS cutoff
    FROM (VALUES (7), (30), (60), (90), (180), (365)) t(retention_days)
), counted AS (
    SELECT retention_days, (SELECT count(*) FROM shop_orders WHERE closed_at_utc <= cutoff) AS cold_orders,
           (SELECT count(*) FROM shop_orders JOIN shop_order_items USING (order_id)
            WHERE closed_at_utc <= cutoff) AS cold_lines,
           (SELECT count(DISTINCT order_id) FROM order_changes
            WHERE op = 'U'
                AND epoch_us(committed_at) - epoch_us(closed_at_utc) > retention_days * 86400000000)
                    AS late_changed_orders
    FROM candidates
)
SELECT retention_days, cold_orders, cold_lines,
       cold_orders / nullif((SELECT count(*) FROM shop_orders), 0) AS cold_share, late_changed_orders
FROM counted
