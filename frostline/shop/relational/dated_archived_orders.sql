-- The archived rows that have a closing time, with its UTC day as text.
SELECT *, strftime(timezone('UTC', closed_at_utc), '%Y') AS year,
       strftime(timezone('UTC', closed_at_utc), '%m') AS month,
       strftime(timezone('UTC', closed_at_utc), '%d') AS day
FROM archived_orders WHERE closed_at_utc IS NOT NULL
