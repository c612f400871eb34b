-- uses: located_files
SELECT feed, grain, left(folder_day::VARCHAR, width) AS period, count(*) AS files,
       sum(size_bytes)::BIGINT AS scan_bytes,
       sum(size_bytes) > 1073741824 AS over_limit
FROM located_files, (VALUES ('day', 10), ('month', 7), ('year', 4), ('all', 0)) grains(grain, width)
WHERE folder_day IS NOT NULL GROUP BY 1, 2, 3
