-- uses: latest_changes
WITH live AS (
    SELECT order_id, customer_id, status, amount, currency, created_at_utc, closed_at_utc
    FROM latest_changes WHERE op <> 'D'
)
SELECT coalesce(s.order_id, l.order_id) AS order_id, s.* EXCLUDE (order_id),
       CASE WHEN l.order_id IS NULL THEN 'insert' WHEN s.order_id IS NULL THEN 'delete'
            WHEN s.order_id IN (SELECT order_id FROM (FROM shop_orders EXCEPT FROM live)) THEN 'update'
            ELSE 'none' END AS repair,
       (SELECT max(change_seq) FROM order_changes) AS snapshot_seq
FROM shop_orders s FULL JOIN live l ON s.order_id = l.order_id
