-- uses: image_attributes
SELECT attribute, tag, count(*) AS images, min(export_to) AS first_seen, max(export_to) AS last_seen,
       CASE WHEN attribute NOT IN ('order_id', 'created_at', 'updated_at', 'closed_at', 'customer_id', 'status',
                                   'amount', 'currency')
            THEN 'unknown' WHEN tag = if(attribute = 'amount', 'N', 'S') THEN 'expected' ELSE 'wrong_tag' END AS finding
FROM (SELECT *, if(len(json_keys(content)) = 1, json_keys(content)[1], 'invalid') AS tag FROM image_attributes)
GROUP BY attribute, tag
