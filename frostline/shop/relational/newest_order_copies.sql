-- Each archived order's copy from its greatest batch.
SELECT * FROM archived_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY archive_batch_id DESC) = 1
