-- The number of source lines of each order that has any.
SELECT order_id, count(*) AS lines FROM shop_order_items GROUP BY order_id
