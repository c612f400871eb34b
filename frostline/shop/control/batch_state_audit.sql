WITH steps AS (
    SELECT log_id, archive_batch_id, feed,
           lag(status) OVER (PARTITION BY archive_batch_id ORDER BY log_id) AS previous_status, status,
           ['PLANNED', 'INGESTING', 'INGESTED', 'VALIDATING', 'PUBLISHED', 'GRACE_PERIOD', 'PURGING',
            'COMPLETED'] AS main
    FROM batch_log
)
SELECT * EXCLUDE (main) FROM steps
WHERE NOT coalesce(
    (previous_status IS NULL AND status = 'PLANNED') OR previous_status = status
    OR list_position(main, previous_status) + 1 = list_position(main, status)
    OR (list_position(main, previous_status) <= 6 AND status IN ('FAILED', 'VALIDATION_FAILED'))
    OR (previous_status IN ('FAILED', 'VALIDATION_FAILED') AND status IN ('PLANNED', 'INGESTING'))
    OR (previous_status IN ('PURGING', 'COMPLETED') AND status = 'PURGE_PARTIAL')
    OR (previous_status = 'PURGE_PARTIAL' AND status IN ('PURGING', 'COMPLETED')), false)
