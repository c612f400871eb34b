WITH sides AS (
    SELECT status, currency, strftime(timezone('UTC', closed_at_utc), '%Y-%m-%d') AS day, amount, live
    FROM (SELECT *, true AS live FROM shop_orders
          UNION ALL SELECT * EXCLUDE (archive_batch_id), false FROM archived_orders)
    WHERE closed_at_utc <= TIMESTAMPTZ '2025-03-01 00:00:00+00'
), totals AS (
    SELECT CASE grouping(status, currency, day) WHEN 3 THEN 'status' WHEN 5 THEN 'currency' WHEN 6 THEN 'day'
                ELSE 'all' END AS dimension,
           coalesce(status, currency, day, '') AS member,
           count(*) FILTER (live) AS source_rows, count(*) FILTER (NOT live) AS archive_rows,
           coalesce(sum(amount) FILTER (live), 0) AS source_sum,
           coalesce(sum(amount) FILTER (NOT live), 0) AS archive_sum,
           min(amount) FILTER (live) AS source_min, min(amount) FILTER (NOT live) AS archive_min,
           max(amount) FILTER (live) AS source_max, max(amount) FILTER (NOT live) AS archive_max
    FROM sides GROUP BY GROUPING SETS ((status), (currency), (day), ())
)
SELECT *, archive_rows - source_rows AS row_diff, archive_sum - source_sum AS sum_diff,
       row_diff = 0 AND sum_diff = 0 AND source_min IS NOT DISTINCT FROM archive_min
           AND source_max IS NOT DISTINCT FROM archive_max AS agrees
FROM totals
