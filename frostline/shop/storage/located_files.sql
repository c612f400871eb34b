-- Each file with its zone and feed, and its folder day if it is a data file.
SELECT *, split_part(file_path, '/', 1) AS lake_zone, split_part(file_path, '/', 2) AS feed,
       CASE WHEN regexp_full_match(file_path, 'curated/[^/]+/year=\d{4}/month=\d\d/day=\d\d/[^/_.][^/]*\.parquet')
                 AND split_part(file_path, '/', 3) <> 'year=0000'
            THEN try_cast(split_part(file_path, '/', 3)[6:] || '-' || split_part(file_path, '/', 4)[7:] || '-'
                          || split_part(file_path, '/', 5)[5:] AS DATE) END AS folder_day
FROM archive_files
