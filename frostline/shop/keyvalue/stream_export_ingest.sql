-- uses: decoded_export_lines
SELECT DISTINCT order_id, created_at, updated_at, closed_at, customer_id, status, amount, currency, year, month, day
FROM decoded_export_lines WHERE keyed AND image IS NOT NULL
