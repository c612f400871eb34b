-- uses: order_line_counts
WITH proven_orders AS (
    FROM shop_orders INTERSECT SELECT * EXCLUDE (archive_batch_id) FROM archived_orders
), proven_lines AS (
    SELECT order_id, count(*) AS proven
    FROM (FROM shop_order_items INTERSECT SELECT * EXCLUDE (archive_batch_id) FROM archived_order_items)
    GROUP BY order_id
), days AS (
    SELECT timezone('UTC', s.closed_at_utc)::DATE AS closed_day, count(*) AS source_orders,
           count(p.order_id) AS proven_orders,
           coalesce(sum(lines), 0)::BIGINT AS source_lines, coalesce(sum(proven), 0)::BIGINT AS proven_lines
    FROM shop_orders s LEFT JOIN proven_orders p ON s.order_id = p.order_id
    LEFT JOIN order_line_counts c ON s.order_id = c.order_id LEFT JOIN proven_lines l ON s.order_id = l.order_id
    WHERE s.closed_at_utc < TIMESTAMPTZ '2025-03-01 00:00:00+00'
    GROUP BY 1
)
SELECT *, source_orders = proven_orders AND source_lines = proven_lines AS droppable FROM days
