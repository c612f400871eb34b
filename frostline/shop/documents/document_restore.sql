-- uses: snapshot_order_documents, current_order_documents
SELECT id_type, id_text, a.log_pos AS archived_log_pos, l.log_pos AS live_log_pos,
       CASE WHEN l.log_pos IS NULL THEN 'insert' WHEN l.log_pos = a.log_pos THEN 'skip' ELSE 'conflict' END AS outcome
FROM snapshot_order_documents a LEFT JOIN current_order_documents l USING (id_type, id_text)
