-- uses: feed_watermarks
SELECT feed, watermark,
       CASE WHEN watermark IS NULL THEN 'full' WHEN watermark >= TIMESTAMPTZ '2025-07-01 01:55:00+00' THEN 'skip'
            ELSE 'incremental' END AS action,
       if(action = 'incremental', watermark, NULL) AS export_from,
       if(action = 'skip', NULL, TIMESTAMPTZ '2025-07-01 01:55:00+00') AS export_to
FROM feed_watermarks WHERE ingest_mode = 'incremental-export'
