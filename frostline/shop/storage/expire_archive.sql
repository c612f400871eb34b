-- uses: latest_batch_rows
WITH marked AS (
    SELECT order_id, archive_batch_id, coalesce(legal_hold, false) AS held,
           coalesce(closed_at_utc < (SELECT timezone('UTC',
                   TIMESTAMP '2025-07-01 02:00:00' - to_years(archive_retention_years))
                                     FROM retention_policies WHERE feed = 'shop_orders'), false) AS overdue
    FROM archived_orders LEFT JOIN latest_batch_rows USING (archive_batch_id)
), removed_lines AS (
    FROM archived_order_items SEMI JOIN (FROM marked WHERE overdue AND NOT held) USING (order_id, archive_batch_id)
)
SELECT archive_batch_id, count(*) AS rows_before, count(*) FILTER (overdue AND NOT held) AS expired_rows,
       count(*) FILTER (overdue AND held) AS held_rows, count(*) FILTER (NOT overdue OR held) AS rows_after,
       (SELECT count(*) FROM removed_lines l WHERE l.archive_batch_id = m.archive_batch_id) AS expired_lines
FROM marked m GROUP BY archive_batch_id
