-- uses: dated_source_orders
SELECT o.*, count(l.order_id) AS line_rows,
       coalesce(sum(l.quantity * l.unit_price::DECIMAL(28, 2)), 0)::DECIMAL(38, 2) AS line_value
FROM dated_source_orders o LEFT JOIN shop_order_items l USING (order_id)
WHERE closed_at_utc > TIMESTAMPTZ '2025-03-01 00:00:00+00' AND closed_at_utc <= TIMESTAMPTZ '2025-04-02 00:00:00+00'
GROUP BY ALL
