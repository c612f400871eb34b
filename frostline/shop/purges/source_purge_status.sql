SELECT TIMESTAMPTZ '2024-10-01 09:45:00+00' AS cutoff,
       count(*) FILTER (closed_at_utc <= TIMESTAMPTZ '2024-10-01 09:45:00+00') AS remaining_in_cutoff,
       count(*) AS total_orders,
       count(*) FILTER (status = 'CLOSED') AS closed_orders, count(*) FILTER (status = 'OPEN') AS open_orders,
       (SELECT count(*) FROM shop_order_items) AS total_lines
FROM shop_orders
