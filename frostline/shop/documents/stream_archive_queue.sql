-- uses: current_order_documents
SELECT id_type, id_text, status, closed_at, log_pos, timezone('UTC', closed_at)::DATE + 90 AS due_day,
       due_day <= DATE '2025-07-01' AS is_due
FROM current_order_documents WHERE status IN ('CLOSED', 'CANCELLED') AND closed_at IS NOT NULL
