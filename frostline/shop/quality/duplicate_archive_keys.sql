SELECT order_id, count(*) AS row_count, count(DISTINCT archive_batch_id) AS batches,
       count(DISTINCT (customer_id, status, amount, currency, created_at_utc, closed_at_utc)) AS versions,
       min(archive_batch_id) AS first_batch_id, max(archive_batch_id) AS last_batch_id,
       CASE WHEN batches = 1 THEN 'within_batch' WHEN batches = row_count THEN 'across_batches' ELSE 'both' END AS kind
FROM archived_orders GROUP BY order_id HAVING count(*) > 1
