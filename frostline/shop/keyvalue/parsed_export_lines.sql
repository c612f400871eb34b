-- Each line with the parts of it that are JSON objects.
SELECT *, coalesce(item, new_image) AS image
FROM (
    SELECT *, if(json_type(record, '$.Item') = 'OBJECT', record -> '$.Item', NULL) AS item,
           if(json_type(record, '$.NewImage') = 'OBJECT', record -> '$.NewImage', NULL) AS new_image,
           if(json_type(record, '$.OldImage') = 'OBJECT', record -> '$.OldImage', NULL) AS old_image,
           if(json_type(record, '$.Keys') = 'OBJECT', record -> '$.Keys', NULL) AS item_keys
    FROM (SELECT *, if(json_type(parsed) = 'OBJECT', parsed, NULL) AS record
          FROM (SELECT *, if(json_valid(json_line), json_line, NULL)::JSON AS parsed FROM kv_export_lines))
)
