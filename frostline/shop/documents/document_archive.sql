-- uses: current_order_documents
SELECT id_type, id_text, customer_id, status, amount, currency, created_at, updated_at, closed_at, signature, log_pos,
       strftime(timezone('UTC', closed_at), '%Y') AS year, strftime(timezone('UTC', closed_at), '%m') AS month,
       strftime(timezone('UTC', closed_at), '%d') AS day
FROM current_order_documents
WHERE status IN ('CLOSED', 'CANCELLED') AND closed_at <= TIMESTAMPTZ '2025-04-02 00:00:00+00'
