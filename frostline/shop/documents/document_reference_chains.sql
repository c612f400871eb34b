-- Walks down from the documents where a chain ends; those that are never reached lie in or lead into a loop.
-- uses: current_order_documents
WITH RECURSIVE links AS MATERIALIZED (
    SELECT id_type, id_text, renews_type, renews_text FROM current_order_documents
), reached(id_type, id_text, chain_state, root_id_type, root_id_text, depth) AS (
    SELECT id_type, id_text, if(renews_type IS NULL, 'rooted', 'dangling'), id_type, id_text, 0
    FROM links d WHERE NOT EXISTS (FROM links t WHERE t.id_type = d.renews_type AND t.id_text = d.renews_text)
    UNION ALL
    SELECT d.id_type, d.id_text, chain_state, root_id_type, root_id_text, depth + 1
    FROM reached r JOIN links d ON d.renews_type = r.id_type AND d.renews_text = r.id_text
)
SELECT id_type, id_text, coalesce(chain_state, 'cyclic') AS chain_state, root_id_type, root_id_text, depth,
       if(depth IS NULL, NULL, count(*) OVER (PARTITION BY root_id_type, root_id_text)) AS family_size
FROM links LEFT JOIN reached USING (id_type, id_text)
