-- The true counts that the monthly key estimates must come close to.
SELECT date_trunc('month', timezone('UTC', closed_at_utc))::DATE AS month_start,
       count(*) FILTER (live) AS source_rows, count(*) FILTER (NOT live) AS archive_rows,
       count(DISTINCT order_id) FILTER (NOT live) AS archive_keys, count(DISTINCT order_id) AS combined_keys,
       count(DISTINCT customer_id) FILTER (NOT live) AS archive_customers
FROM (SELECT *, true AS live FROM shop_orders UNION ALL SELECT * EXCLUDE (archive_batch_id), false FROM archived_orders)
WHERE closed_at_utc <= TIMESTAMPTZ '2025-03-01 00:00:00+00' GROUP BY 1
