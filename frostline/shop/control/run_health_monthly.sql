-- uses: latest_batch_rows
WITH first_rows AS (
    SELECT *, count(*) FILTER (status IN ('FAILED', 'VALIDATION_FAILED')) OVER (PARTITION BY archive_batch_id) AS failed
    FROM batch_log QUALIFY row_number() OVER (PARTITION BY archive_batch_id ORDER BY log_id) = 1
)
SELECT f.feed, date_trunc('month', timezone('UTC', f.logged_at))::DATE AS month_start, count(*) AS batches,
       count(published_at) AS published_batches, sum(failed)::BIGINT AS failures,
       count(published_at) / count(*) AS success_rate,
       count(published_at) / count(*) >= 0.99 AS meets_target,
       avg(epoch_us(published_at) - epoch_us(f.logged_at)) / 1e6 AS mean_publish_seconds,
       coalesce(sum(l.purged_record_count), 0)::BIGINT AS purged_records,
       coalesce(sum(l.purge_conflict_count), 0)::BIGINT AS purge_conflicts
FROM first_rows f JOIN latest_batch_rows l USING (archive_batch_id) GROUP BY 1, 2
