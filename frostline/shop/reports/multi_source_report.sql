-- uses: newest_order_copies, newest_item_records, current_order_documents
SELECT source_type, date_trunc('month', timezone('UTC', closed_at))::DATE AS month_start, status,
       coalesce(currency, 'unknown') AS currency, count(*) AS order_count, coalesce(sum(amount), 0) AS total_amount,
       count(*) - count(amount) AS unpriced_orders
FROM (
    SELECT 'relational' AS source_type, status, currency, amount, closed_at_utc AS closed_at FROM newest_order_copies
    UNION ALL SELECT 'keyvalue', status, currency, amount, closed_at FROM newest_item_records WHERE image IS NOT NULL
    UNION ALL SELECT 'document', status, currency, amount, closed_at FROM current_order_documents
) WHERE status IN ('CLOSED', 'CANCELLED') AND closed_at IS NOT NULL GROUP BY 1, 2, 3, 4
