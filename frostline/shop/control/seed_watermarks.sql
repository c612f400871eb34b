WITH control AS (
    FROM batch_log WHERE status = 'PUBLISHED' AND high_watermark IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed ORDER BY high_watermark DESC, log_id DESC) = 1
)
SELECT p.feed,
       CASE WHEN c.feed IS NULL THEN if(bootstrap_cutoff IS NULL, 'no_bootstrap', 'seed')
            WHEN c.date_column <> p.date_column THEN 'column_conflict'
            WHEN c.curated_path <> p.curated_path THEN 'path_conflict'
            WHEN c.date_column IS NOT NULL AND c.curated_path IS NOT NULL THEN 'keep'
            WHEN high_watermark < bootstrap_cutoff THEN 'too_early' ELSE 'upgrade' END AS action,
       coalesce(high_watermark, bootstrap_cutoff) AS watermark
FROM retention_policies p LEFT JOIN control c ON p.feed = c.feed WHERE ingest_mode = 'batch'
