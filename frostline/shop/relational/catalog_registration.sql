-- uses: dated_archived_orders
SELECT year, month, day, count(*) AS row_count, sum(amount) AS total_amount FROM dated_archived_orders GROUP BY ALL
