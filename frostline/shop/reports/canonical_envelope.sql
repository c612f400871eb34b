WITH ingested AS (
    FROM batch_log WHERE status = 'INGESTED'
    QUALIFY row_number() OVER (PARTITION BY archive_batch_id ORDER BY log_id DESC) = 1
)
SELECT a.* EXCLUDE (archive_batch_id), 'shop' AS source_system, 'relational' AS source_type, 'orders' AS source_entity,
       order_id AS source_key, closed_at_utc AS event_time_utc, NULL::TIMESTAMPTZ AS source_updated_at_utc,
       'snapshot' AS operation,
       a.archive_batch_id, schema_version, logged_at AS ingested_at_utc
FROM archived_orders a LEFT JOIN ingested i ON a.archive_batch_id = i.archive_batch_id
