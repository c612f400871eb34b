-- uses: dated_archived_orders
FROM dated_archived_orders WHERE year = '2024' AND month = '11' AND day = '14'
ORDER BY order_id, archive_batch_id LIMIT 20
