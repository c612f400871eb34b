-- uses: newest_item_records
SELECT order_id, created_at, updated_at, closed_at, customer_id, status, amount, currency, export_id, year, month, day
FROM newest_item_records WHERE image IS NOT NULL
