SELECT log_id, alarm, archive_batch_id, feed, logged_at
FROM (
    SELECT *, 'count_mismatch' AS alarm FROM batch_log
    WHERE status = 'PUBLISHED' AND source_record_count <> archive_record_count
    UNION ALL
    SELECT *, 'purge_unpublished' FROM batch_log r WHERE status = 'PURGING' AND NOT EXISTS (
        FROM batch_log p
        WHERE p.archive_batch_id = r.archive_batch_id AND p.status = 'PUBLISHED' AND p.log_id < r.log_id)
    UNION ALL
    SELECT *, 'purge_on_hold' FROM batch_log WHERE status = 'PURGING' AND legal_hold
    UNION ALL
    SELECT *, 'stale_feed' FROM batch_log
    WHERE log_id IN (SELECT max(log_id) FROM batch_log GROUP BY feed)
      AND feed NOT IN (SELECT feed FROM batch_log
                       WHERE status = 'PUBLISHED' AND logged_at >= TIMESTAMPTZ '2025-06-30 02:00:00+00')
)
