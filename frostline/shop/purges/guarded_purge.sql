-- uses: latest_batch_rows, order_line_counts
WITH versions AS (
    SELECT a.* FROM archived_orders a JOIN latest_batch_rows b USING (archive_batch_id)
    WHERE b.visible AND b.published_at <= TIMESTAMPTZ '2025-05-17 02:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY archive_batch_id DESC) = 1
), judged AS (
    SELECT v.order_id, v.archive_batch_id,
           CASE WHEN v.order_id IN (SELECT order_id FROM archived_orders JOIN latest_batch_rows USING (archive_batch_id)
                                    WHERE legal_hold)
                THEN 'held'
                WHEN v.order_id NOT IN (SELECT order_id FROM shop_orders) THEN 'already_gone'
                WHEN v.order_id IN (SELECT order_id
                                    FROM (SELECT * EXCLUDE (archive_batch_id) FROM versions EXCEPT FROM shop_orders))
                THEN 'conflict'
                WHEN v.order_id IN (SELECT order_id
                        FROM (FROM shop_order_items
                              EXCEPT SELECT * EXCLUDE (archive_batch_id) FROM archived_order_items))
                THEN 'lines_missing' ELSE 'deleted' END AS outcome
    FROM versions v
)
SELECT judged.*, if(outcome = 'deleted', coalesce(lines, 0), 0) AS deleted_child_rows
FROM judged LEFT JOIN order_line_counts USING (order_id)
