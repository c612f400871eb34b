-- uses: newest_order_copies
SELECT order_id,
       CASE WHEN a.closed_at_utc < TIMESTAMPTZ '2024-07-01 02:00:00+00' THEN 'expired'
            WHEN a.closed_at_utc < TIMESTAMPTZ '2024-10-04 02:00:00+00' THEN 'deep_archive'
            WHEN archive_batch_id IS NOT NULL THEN 'archived' WHEN landed THEN 'landing'
            WHEN s.closed_at_utc <= TIMESTAMPTZ '2025-04-02 02:00:00+00' THEN 'cooling' ELSE 'hot' END AS stage,
       s.status IS NOT NULL AS in_source
FROM shop_orders s FULL JOIN newest_order_copies a USING (order_id)
FULL JOIN (SELECT DISTINCT order_id, true AS landed FROM landed_orders) USING (order_id)
