-- uses: located_files, latest_batch_rows
SELECT lake_zone, feed, coalesce(storage_class, 'standard') AS storage_class, count(*) AS files,
       sum(size_bytes)::BIGINT AS total_bytes,
       coalesce(sum(size_bytes) FILTER (overdue AND legal_hold IS NOT TRUE), 0)::BIGINT AS expirable_bytes,
       coalesce(sum(size_bytes) FILTER (overdue AND legal_hold), 0)::BIGINT AS held_bytes
FROM (
    SELECT f.*, legal_hold, folder_day < DATE '2025-07-01' - to_years(archive_retention_years) AS overdue
    FROM located_files f LEFT JOIN retention_policies p ON f.feed = p.feed
    LEFT JOIN latest_batch_rows b ON f.archive_batch_id = b.archive_batch_id
) GROUP BY 1, 2, 3
