-- uses: kv_export_archive
FROM kv_export_archive WHERE year = '2024' AND month = '11' AND day = '14'
ORDER BY order_id, created_at, export_id LIMIT 20
