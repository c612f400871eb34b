-- uses: kv_export_archive
SELECT status, count(*) AS total_orders, sum(amount) AS total_amount
FROM kv_export_archive WHERE year = '2025' AND month = '03' GROUP BY status
ORDER BY total_orders DESC, status NULLS FIRST
