-- uses: located_files
SELECT feed, folder_day, archive_batch_id, count(*) AS small_files, sum(size_bytes)::BIGINT AS small_bytes,
       sum(row_count)::BIGINT AS total_rows, greatest(ceil(small_bytes / 536870912), 1)::BIGINT AS target_files,
       small_files - target_files AS files_saved
FROM located_files
WHERE folder_day IS NOT NULL AND size_bytes < 134217728 AND archive_batch_id IS NOT NULL AND row_count IS NOT NULL
  AND storage_class IS DISTINCT FROM 'deep'
GROUP BY feed, folder_day, archive_batch_id HAVING count(*) >= 2
