-- uses: located_files
SELECT feed, folder_day, count(*) AS files, sum(size_bytes)::BIGINT AS total_bytes,
       median(size_bytes::DOUBLE) AS median_bytes,
       count(*) FILTER (size_bytes < 134217728) AS small_files, small_files / files AS small_share
FROM located_files WHERE folder_day IS NOT NULL GROUP BY feed, folder_day
