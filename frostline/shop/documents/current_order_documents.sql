-- Each document's latest record, unless that deleted it.
-- uses: usable_order_documents
FROM (FROM usable_order_documents QUALIFY row_number() OVER (PARTITION BY id_type, id_text ORDER BY log_pos DESC) = 1)
WHERE op <> 'delete'
