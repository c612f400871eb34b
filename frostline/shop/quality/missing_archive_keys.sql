SELECT order_id, closed_at_utc, amount FROM shop_orders
WHERE closed_at_utc <= TIMESTAMPTZ '2025-03-01 00:00:00+00'
  AND order_id NOT IN (SELECT order_id FROM archived_orders WHERE closed_at_utc <= TIMESTAMPTZ '2025-03-01 00:00:00+00')
