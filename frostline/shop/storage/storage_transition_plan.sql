-- uses: located_files
SELECT feed, folder_day, storage_class, target_class, count(*) AS files, sum(size_bytes)::BIGINT AS total_bytes,
       if(storage_class = 'deep' OR storage_class = 'infrequent' AND target_class = 'standard', 'too_early', 'due')
           AS finding
FROM (
    SELECT feed, folder_day, size_bytes, coalesce(storage_class, 'standard') AS storage_class,
           CASE WHEN folder_day <= DATE '2025-07-01' - 270 THEN 'deep'
                WHEN folder_day <= DATE '2025-07-01' - 90 THEN 'infrequent' ELSE 'standard' END AS target_class
    FROM located_files WHERE folder_day IS NOT NULL
)
WHERE storage_class <> target_class GROUP BY 1, 2, 3, 4
