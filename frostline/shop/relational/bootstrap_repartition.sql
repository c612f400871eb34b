SELECT * EXCLUDE (load_file, closed), strftime(closed, '%Y') AS year, strftime(closed, '%m') AS month,
       strftime(closed, '%d') AS day
FROM (SELECT *, timezone('UTC', closed_at_utc) AS closed FROM landed_orders WHERE closed_at_utc IS NOT NULL)
