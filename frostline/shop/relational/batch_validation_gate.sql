-- uses: latest_batch_rows
WITH batches AS (FROM latest_batch_rows WHERE feed = 'shop_orders' AND high_watermark IS NOT NULL),
sides AS (
    SELECT *, 1 AS side FROM archived_orders SEMI JOIN batches USING (archive_batch_id)
    UNION ALL BY NAME
    SELECT o.*, archive_batch_id, -1 AS side
    FROM shop_orders o JOIN batches
      ON closed_at_utc <= high_watermark AND closed_at_utc > coalesce(low_watermark, '-infinity')
), whole AS (
    SELECT archive_batch_id, abs(sum(side)) AS rows_apart,
           (min(closed_at_utc) FILTER (side = 1) IS DISTINCT FROM min(closed_at_utc) FILTER (side = -1))::INT
           + (max(closed_at_utc) FILTER (side = 1) IS DISTINCT FROM max(closed_at_utc) FILTER (side = -1))::INT
           + (min(order_id) FILTER (side = 1) IS DISTINCT FROM min(order_id) FILTER (side = -1))::INT
           + (max(order_id) FILTER (side = 1) IS DISTINCT FROM max(order_id) FILTER (side = -1))::INT AS bounds_apart
    FROM sides GROUP BY archive_batch_id
), first_published AS (
    SELECT order_id, min(archive_batch_id) AS first_batch
    FROM archived_orders JOIN latest_batch_rows USING (archive_batch_id) WHERE visible GROUP BY order_id
), findings AS (
    SELECT archive_batch_id, unnest(['count', 'duplicate_keys', 'bounds', 'totals', 'schema', 'files']) AS check_name,
           0 AS found
    FROM batches
    UNION ALL SELECT archive_batch_id, 'count', rows_apart FROM whole
    UNION ALL SELECT archive_batch_id, 'bounds', bounds_apart FROM whole
    UNION ALL SELECT archive_batch_id, 'totals', 1 FROM sides
    GROUP BY archive_batch_id, status, currency, timezone('UTC', closed_at_utc)::DATE
    HAVING sum(side) <> 0 OR sum(if(side = 1, amount, -amount)) <> 0
    UNION ALL SELECT archive_batch_id, 'duplicate_keys', 1 FROM sides LEFT JOIN first_published USING (order_id)
    WHERE side = 1 GROUP BY archive_batch_id, order_id HAVING count(*) > 1 OR min(first_batch) < archive_batch_id
)
SELECT archive_batch_id, check_name, sum(found)::BIGINT AS mismatches,
       if(sum(sum(found)) OVER (PARTITION BY archive_batch_id) = 0, 'PUBLISHED', 'VALIDATION_FAILED') AS state
FROM findings GROUP BY archive_batch_id, check_name
