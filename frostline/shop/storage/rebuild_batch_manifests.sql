-- uses: located_files, latest_batch_rows
SELECT archive_batch_id, count(*) AS files, sum(size_bytes)::BIGINT AS total_bytes,
       coalesce(sum(row_count), 0)::BIGINT AS total_rows,
       count(*) - count(row_count) AS unread_files, min(folder_day) AS first_day, max(folder_day) AS last_day,
       min(min_event_at) AS min_event_at, max(max_event_at) AS max_event_at, any_value(status) AS logged_status
FROM located_files LEFT JOIN latest_batch_rows USING (archive_batch_id)
WHERE folder_day IS NOT NULL AND archive_batch_id IS NOT NULL GROUP BY archive_batch_id
