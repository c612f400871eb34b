-- Each order's change with the greatest position.
FROM order_changes QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_seq DESC) = 1
