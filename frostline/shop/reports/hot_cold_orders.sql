-- uses: newest_order_copies
WITH hot AS (FROM shop_orders WHERE closed_at_utc IS NULL OR closed_at_utc > TIMESTAMPTZ '2025-03-01 00:00:00+00')
SELECT *, 'hot' AS tier, NULL AS archive_batch_id FROM hot
UNION ALL
SELECT * EXCLUDE (archive_batch_id), 'cold', archive_batch_id FROM newest_order_copies ANTI JOIN hot USING (order_id)
WHERE closed_at_utc <= TIMESTAMPTZ '2025-03-01 00:00:00+00'
