-- uses: latest_batch_rows
WITH failed AS (
    SELECT archive_batch_id FROM latest_batch_rows WHERE status IN ('FAILED', 'VALIDATION_FAILED')
), uncovered AS (
    SELECT DISTINCT archive_batch_id, order_id FROM archived_orders
    WHERE order_id NOT IN (SELECT order_id FROM archived_orders ANTI JOIN failed USING (archive_batch_id))
), counted AS (
    SELECT archive_batch_id,
           (SELECT count(*) FROM archived_orders a WHERE a.archive_batch_id = f.archive_batch_id) AS order_rows,
           (SELECT count(*) FROM archived_order_items l WHERE l.archive_batch_id = f.archive_batch_id) AS line_rows,
           (SELECT count(*) FROM uncovered u WHERE u.archive_batch_id = f.archive_batch_id) AS uncovered_orders,
           (SELECT count(*) FROM uncovered u ANTI JOIN shop_orders USING (order_id)
            WHERE u.archive_batch_id = f.archive_batch_id) AS sole_copy_orders
    FROM failed f
)
SELECT *, if(sole_copy_orders > 0, 'kept', 'removed') AS action FROM counted WHERE order_rows + line_rows > 0
