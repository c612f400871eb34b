-- uses: decoded_export_lines
SELECT * FROM (
    SELECT line_id, export_id,
           CASE WHEN record IS NULL THEN 'unreadable' WHEN image IS NULL AND item_keys IS NULL THEN 'no_record'
                WHEN NOT keyed THEN 'bad_key' WHEN image IS NULL THEN NULL
                WHEN updated_at IS NULL AND json_keys(image, '$.updated_at') <> ['NULL']
                  OR closed_at IS NULL AND json_keys(image, '$.closed_at') <> ['NULL'] THEN 'bad_time'
                WHEN amount IS NULL THEN 'bad_amount'
                WHEN customer_id IS NULL OR status IS NULL OR currency IS NULL THEN 'missing_required' END AS reason,
           json_line
    FROM decoded_export_lines
) WHERE reason IS NOT NULL
