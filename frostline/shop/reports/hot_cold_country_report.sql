-- uses: newest_order_copies
WITH all_orders AS (
    FROM shop_orders
    UNION ALL SELECT * EXCLUDE (archive_batch_id) FROM newest_order_copies ANTI JOIN shop_orders USING (order_id)
), order_units AS (
    SELECT order_id, sum(quantity) AS units
    FROM (SELECT order_id, quantity FROM shop_order_items
          UNION ALL
          (SELECT order_id, quantity FROM archived_order_items ANTI JOIN shop_order_items USING (order_item_id)
           QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY archive_batch_id DESC) = 1))
    GROUP BY order_id
)
SELECT date_trunc('month', timezone('UTC', closed_at_utc))::DATE AS month_start,
       coalesce(country, 'unknown') AS country, currency,
       count(*) AS order_count, count(DISTINCT customer_id) AS customer_count, sum(amount) AS revenue,
       coalesce(sum(units), 0)::BIGINT AS units
FROM all_orders LEFT JOIN order_units USING (order_id) LEFT JOIN shop_customers USING (customer_id)
WHERE status = 'CLOSED' AND closed_at_utc IS NOT NULL GROUP BY 1, 2, 3
