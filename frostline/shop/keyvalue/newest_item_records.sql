-- Each item's newest image or delete.
-- uses: decoded_export_lines
FROM decoded_export_lines WHERE keyed
QUALIFY row_number() OVER (PARTITION BY order_id, created_at
                           ORDER BY export_to DESC, updated_at DESC NULLS LAST, line_id DESC) = 1
