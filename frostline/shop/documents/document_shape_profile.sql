-- uses: parsed_order_documents
WITH used AS (FROM parsed_order_documents WHERE op <> 'delete')
SELECT field_name,
       CASE json_type(content) WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
            WHEN 'ARRAY' THEN 'array'
            WHEN 'OBJECT'
                THEN if(len(json_keys(content)) = 1 AND starts_with(json_keys(content)[1], '$'), json_keys(content)[1],
                        'object')
            ELSE if(content IS NULL, 'null', 'number') END AS value_type,
       count(*) AS records, count(*) / (SELECT count(*) FROM used) AS record_share, min(log_pos) AS first_log_pos
FROM (SELECT log_pos, unnest(json_keys(doc)) AS field_name, unnest(doc -> '$.*') AS content FROM used)
GROUP BY 1, 2
