-- uses: image_attributes
WITH RECURSIVE nodes(line_id, leaf_path, depth, content) AS (
    SELECT line_id, attribute, 1, content FROM image_attributes WHERE json_keys(content) IN (['M'], ['L'])
    UNION ALL
    SELECT line_id, leaf_path || '/' || step, depth + 1, child
    FROM (
        SELECT line_id, leaf_path, depth, unnest(children) AS child,
               unnest(if(json_keys(content) = ['M'], json_keys(content, '$.M'), range(len(children))::VARCHAR[]))
                   AS step
        FROM (SELECT *,
                CASE json_keys(content) WHEN ['M'] THEN content -> '$.M.*'
                     WHEN ['L'] THEN content -> '$.L[*]' END AS children
              FROM nodes)
    )
), tagged AS (
    SELECT *, json_keys(content)[1] AS tag, (content -> '$.*')[1] AS inside FROM nodes WHERE len(json_keys(content)) = 1
)
SELECT line_id, leaf_path, depth, tag, if(tag IN ('S', 'N', 'B', 'BOOL'), inside ->> '$', NULL) AS leaf_text
FROM tagged
WHERE CASE WHEN tag IN ('S', 'N', 'B') THEN json_type(inside) = 'VARCHAR'
           WHEN tag IN ('BOOL', 'NULL') THEN json_type(inside) = 'BOOLEAN'
           WHEN tag IN ('SS', 'NS', 'BS') THEN json_type(inside) = 'ARRAY'
           WHEN tag = 'M' THEN inside::VARCHAR = '{}' WHEN tag = 'L' THEN inside::VARCHAR = '[]' END
