SELECT order_id, status, amount, currency, closed_at_utc FROM archived_orders
WHERE customer_id = 'C-700' AND closed_at_utc >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND closed_at_utc < TIMESTAMPTZ '2025-04-01 00:00:00+00'
