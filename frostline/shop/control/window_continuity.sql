SELECT archive_batch_id, feed, low_watermark, high_watermark,
       lag(high_watermark) OVER (PARTITION BY feed ORDER BY high_watermark, archive_batch_id) AS previous_high,
       CASE WHEN previous_high IS NULL THEN 'first'
            WHEN low_watermark IS NULL OR low_watermark < previous_high THEN 'overlap'
            WHEN low_watermark > previous_high THEN 'gap' ELSE 'contiguous' END AS relation,
       (epoch_us(low_watermark) - epoch_us(previous_high)) // 1000000 AS gap_seconds
FROM (FROM batch_log WHERE status = 'PUBLISHED' AND high_watermark IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY archive_batch_id ORDER BY log_id DESC) = 1)
