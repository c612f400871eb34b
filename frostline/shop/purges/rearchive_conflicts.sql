-- uses: latest_batch_rows
WITH shown AS (FROM latest_batch_rows WHERE visible),
copies AS (
    FROM archived_orders SEMI JOIN shown USING (archive_batch_id)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY archive_batch_id DESC) = 1
), changed AS (FROM shop_orders EXCEPT SELECT * EXCLUDE (archive_batch_id) FROM copies),
unarchived_lines AS (
    FROM shop_order_items
    EXCEPT SELECT * EXCLUDE (archive_batch_id) FROM archived_order_items SEMI JOIN shown USING (archive_batch_id)
), held AS (SELECT order_id FROM archived_orders JOIN latest_batch_rows USING (archive_batch_id) WHERE legal_hold),
judged AS (
    SELECT o.order_id, coalesce(o.closed_at_utc <= TIMESTAMPTZ '2025-04-02 00:00:00+00', false) AS cold,
           CASE WHEN c.order_id IS NULL
                THEN if(o.closed_at_utc <= TIMESTAMPTZ '2025-03-01 00:00:00+00', 'missing', NULL)
                WHEN o.order_id IN (SELECT order_id FROM changed) THEN 'changed'
                WHEN o.order_id IN (SELECT order_id FROM unarchived_lines) THEN 'lines_missing' END AS reason,
           if(cold, 'shop_orders-20250701c', c.archive_batch_id) AS archive_batch_id,
           if(cold, o.status, c.status) AS status, if(cold, o.amount, c.amount) AS amount,
           if(cold, o.closed_at_utc, c.closed_at_utc) AS closed_at_utc
    FROM shop_orders o LEFT JOIN copies c ON o.order_id = c.order_id
)
SELECT * EXCLUDE (cold),
       CASE WHEN NOT cold THEN 'hot' WHEN order_id IN (FROM held) THEN 'held' ELSE 'deleted' END AS outcome,
       if(cold, (SELECT count(*) FROM shop_order_items i WHERE i.order_id = judged.order_id), 0) AS rearchived_lines
FROM judged WHERE reason IS NOT NULL
