SELECT order_id, (row_number() OVER (ORDER BY order_id))::INTEGER AS page_position, closed_at_utc
FROM shop_orders WHERE closed_at_utc <= TIMESTAMPTZ '2025-03-01 00:00:00+00' AND order_id > 'SO-3'
ORDER BY order_id LIMIT 500
