-- uses: newest_order_copies
SELECT timezone('UTC', closed_at_utc)::DATE AS closed_day, status, currency, count(*) AS order_count,
       sum(amount) AS total_amount, min(amount) AS min_amount, max(amount) AS max_amount
FROM newest_order_copies WHERE closed_at_utc IS NOT NULL GROUP BY ALL
