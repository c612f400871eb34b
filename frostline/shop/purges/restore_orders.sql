-- uses: newest_order_copies
WITH absent_lines AS (
    SELECT order_id, count(*) AS lines
    FROM (FROM archived_order_items
          QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY archive_batch_id DESC) = 1)
    ANTI JOIN shop_order_items USING (order_item_id)
    GROUP BY order_id
), judged AS (
    SELECT order_id, archive_batch_id,
           CASE WHEN order_id IN (SELECT order_id
                   FROM (SELECT * EXCLUDE (archive_batch_id) FROM newest_order_copies INTERSECT FROM shop_orders))
                THEN 'skip'
                WHEN order_id IN (SELECT order_id FROM shop_orders) THEN 'conflict'
                WHEN customer_id NOT IN (SELECT customer_id FROM shop_customers) THEN 'no_customer'
                ELSE 'insert' END AS action
    FROM newest_order_copies
)
SELECT judged.*, if(action = 'insert', coalesce(lines, 0), 0) AS restored_lines
FROM judged LEFT JOIN absent_lines USING (order_id)
