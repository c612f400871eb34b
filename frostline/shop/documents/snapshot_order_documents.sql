-- Each document as the snapshot archived it.
-- uses: usable_order_documents
FROM usable_order_documents WHERE op = 'snapshot'
QUALIFY row_number() OVER (PARTITION BY id_type, id_text ORDER BY log_pos DESC) = 1
