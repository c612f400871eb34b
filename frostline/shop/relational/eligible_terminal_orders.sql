SELECT * EXCLUDE (created), strftime(created, '%Y') AS year, strftime(created, '%m') AS month,
       strftime(created, '%d') AS day
FROM (SELECT *, timezone('UTC', created_at_utc) AS created FROM shop_orders)
WHERE created_at_utc <= TIMESTAMPTZ '2025-04-02 00:00:00+00' AND status IN ('CLOSED', 'CANCELLED')
