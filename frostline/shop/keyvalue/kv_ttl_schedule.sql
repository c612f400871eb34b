-- uses: newest_item_records, latest_batch_rows
WITH exports AS (
    SELECT high_watermark AS export_to, bool_or(legal_hold) AS held, bool_or(visible) AS published,
           bool_or(visible AND published_at <= TIMESTAMPTZ '2025-06-17 02:00:00+00') AS due
    FROM latest_batch_rows WHERE feed = 'kv_orders' GROUP BY high_watermark
)
SELECT order_id, created_at, export_id,
       CASE WHEN held THEN 'held'
            WHEN status IS NULL OR status NOT IN ('CLOSED', 'CANCELLED') OR closed_at IS NULL THEN 'unfinished'
            WHEN published IS NOT TRUE THEN 'unpublished' WHEN due IS NOT TRUE THEN 'in_grace' ELSE 'set' END
           AS decision,
       if(decision = 'set', greatest(closed_at + INTERVAL 2160 HOURS, TIMESTAMPTZ '2025-07-01 02:00:00+00'), NULL)
           AS expires_at
FROM newest_item_records LEFT JOIN exports USING (export_to) WHERE image IS NOT NULL
