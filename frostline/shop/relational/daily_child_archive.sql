-- uses: dated_source_orders
SELECT l.*, year, month, day
FROM shop_order_items l JOIN dated_source_orders USING (order_id)
WHERE closed_at_utc > TIMESTAMPTZ '2025-03-01 00:00:00+00' AND closed_at_utc <= TIMESTAMPTZ '2025-04-02 00:00:00+00'
