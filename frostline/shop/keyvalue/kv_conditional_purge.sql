-- uses: full_export_items, newest_item_records
SELECT order_id, created_at, a.updated_at AS archived_updated_at, l.updated_at AS live_updated_at,
       CASE WHEN l.image IS NULL THEN 'already_gone' WHEN a.updated_at = l.updated_at THEN 'deleted'
            ELSE 'conflict' END AS outcome
FROM full_export_items a JOIN newest_item_records l USING (order_id, created_at)
WHERE a.status IN ('CLOSED', 'CANCELLED') AND a.closed_at <= TIMESTAMPTZ '2024-12-01 00:55:00+00'
