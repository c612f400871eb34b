-- uses: located_files, latest_batch_rows
SELECT * FROM (
    SELECT file_path, lake_zone, f.feed, archive_batch_id, size_bytes,
           CASE WHEN coalesce(folder_day, timezone('UTC', high_watermark)::DATE)
                     < DATE '2025-07-01' - to_years(archive_retention_years) THEN 'expired'
                WHEN lake_zone IN ('staging', 'curated') AND status IN ('FAILED', 'VALIDATION_FAILED')
                THEN 'failed_batch'
                WHEN visible AND (lake_zone = 'staging' OR list_contains(string_split(file_path, '/'), '_temporary'))
                THEN 'leftover' END AS reason
    FROM located_files f LEFT JOIN retention_policies p ON f.feed = p.feed
    LEFT JOIN latest_batch_rows USING (archive_batch_id)
    WHERE legal_hold IS NOT TRUE
) WHERE reason IS NOT NULL
