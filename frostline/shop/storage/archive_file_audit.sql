-- uses: located_files, latest_batch_rows
SELECT file_path, problem, archive_batch_id, size_bytes
FROM located_files LEFT JOIN latest_batch_rows USING (archive_batch_id),
     (VALUES ('stray'), ('empty'), ('unreadable'), ('misfiled'), ('unpublished')) problems(problem)
WHERE starts_with(file_path, 'curated/') AND left(split_part(file_path, '/', -1), 1) NOT IN ('_', '.')
  AND CASE WHEN folder_day IS NULL THEN problem = 'stray'
           WHEN problem = 'empty' THEN size_bytes = 0 OR row_count = 0
           WHEN problem = 'unreadable' THEN size_bytes > 0 AND row_count IS NULL
           WHEN problem = 'misfiled'
               THEN timezone('UTC', min_event_at)::DATE <> folder_day
                   OR timezone('UTC', max_event_at)::DATE <> folder_day
           WHEN problem = 'unpublished' THEN visible IS NOT TRUE END
