-- uses: latest_batch_rows
SELECT *, (row_number() OVER (ORDER BY order_id) - 1) // 500 + 1 AS chunk_no
FROM (
    SELECT a.* FROM archived_orders a JOIN latest_batch_rows b USING (archive_batch_id)
    WHERE b.status IN ('PUBLISHED', 'GRACE_PERIOD') AND b.published_at <= TIMESTAMPTZ '2025-05-17 02:00:00+00'
      AND order_id NOT IN (SELECT order_id FROM archived_orders JOIN latest_batch_rows USING (archive_batch_id)
                           WHERE legal_hold)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY archive_batch_id DESC) = 1
)
