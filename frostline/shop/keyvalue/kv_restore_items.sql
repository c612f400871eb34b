-- uses: full_export_items, newest_item_records
SELECT order_id, created_at, a.updated_at AS archived_updated_at, l.updated_at AS live_updated_at,
       CASE WHEN l.image IS NULL THEN 'insert' WHEN a.updated_at = l.updated_at THEN 'skip'
            ELSE 'conflict' END AS outcome
FROM full_export_items a JOIN newest_item_records l USING (order_id, created_at)
