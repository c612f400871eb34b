-- uses: snapshot_order_documents, current_order_documents
SELECT id_type, id_text, a.closed_at,
       (row_number() OVER (ORDER BY a.closed_at, id_type, id_text) - 1) // 500 + 1 AS batch_no,
       CASE WHEN l.log_pos IS NULL THEN 'already_gone' WHEN l.log_pos = a.log_pos THEN 'deleted'
            ELSE 'conflict' END AS outcome
FROM snapshot_order_documents a LEFT JOIN current_order_documents l USING (id_type, id_text)
WHERE a.status IN ('CLOSED', 'CANCELLED') AND a.closed_at <= TIMESTAMPTZ '2024-10-17 00:00:00+00'
