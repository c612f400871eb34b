-- Each batch's latest log row, whether it makes the batch visible, and when the batch was first published.
SELECT *, status IN ('PUBLISHED', 'GRACE_PERIOD', 'PURGING', 'PURGE_PARTIAL', 'COMPLETED') AS visible,
       min(logged_at) FILTER (status = 'PUBLISHED') OVER (PARTITION BY archive_batch_id) AS published_at
FROM batch_log
QUALIFY row_number() OVER (PARTITION BY archive_batch_id ORDER BY log_id DESC) = 1
