-- uses: feed_watermarks
SELECT feed, watermark, timezone('UTC', (DATE '2025-07-01' - hot_retention_days)::TIMESTAMP) AS cutoff,
       CASE WHEN watermark IS NULL THEN 'no_watermark' WHEN watermark >= cutoff THEN 'skip' ELSE 'run' END AS action,
       if(action = 'run', watermark, NULL) AS window_from, if(action = 'run', cutoff, NULL) AS window_to,
       if(action = 'run', DATE '2025-07-01' - hot_retention_days, NULL) AS batch_date
FROM feed_watermarks WHERE ingest_mode = 'batch'
