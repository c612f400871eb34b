-- uses: dated_archived_orders
SELECT status, count(*) AS total_orders, sum(amount) AS total_amount
FROM dated_archived_orders WHERE year = '2024' AND month = '11' AND day = '14' GROUP BY status
ORDER BY total_orders DESC, status
