-- uses: latest_batch_rows
WITH judged AS (
    SELECT a.archive_batch_id, a.order_id, s.order_id IS NULL AS gone,
           NOT gone AND (a.customer_id, a.status, a.amount, a.currency, a.created_at_utc, a.closed_at_utc)
               IS NOT DISTINCT FROM (s.customer_id, s.status, s.amount, s.currency, s.created_at_utc,
                                     s.closed_at_utc) AS same
    FROM (SELECT DISTINCT * FROM archived_orders) a LEFT JOIN shop_orders s ON a.order_id = s.order_id
)
SELECT archive_batch_id, status, count(*) AS manifest_keys, count(*) FILTER (gone) AS deleted,
       count(*) FILTER (NOT gone AND NOT same) AS conflicts, count(*) FILTER (same) AS still_present,
       min(order_id) FILTER (same) AS resume_order_id
FROM judged JOIN latest_batch_rows USING (archive_batch_id)
WHERE status IN ('PURGING', 'PURGE_PARTIAL', 'COMPLETED')
GROUP BY ALL
