-- uses: decoded_export_lines, decoded_export_images
SELECT export_id, count(*) AS line_count, count(*) FILTER (kind = 'snapshot') AS snapshots,
       count(*) FILTER (kind = 'insert') AS inserts,
       count(*) FILTER (kind = 'update') AS updates, count(*) FILTER (kind = 'delete') AS deletes,
       count(*) FILTER (kind IS NULL) AS rejects,
       coalesce(sum(amount), 0) - coalesce(sum(old_amount) FILTER (kind IS NOT NULL), 0) AS amount_delta
FROM (
    SELECT *, CASE WHEN item IS NOT NULL THEN 'snapshot'
                   WHEN new_image IS NOT NULL THEN if(old_image IS NULL, 'insert', 'update')
                   WHEN item_keys IS NOT NULL THEN 'delete' END AS kind
    FROM decoded_export_lines
) LEFT JOIN (SELECT line_id, amount AS old_amount FROM decoded_export_images WHERE side = 'old') USING (line_id)
GROUP BY export_id
