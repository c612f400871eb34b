-- Each line with its declared attributes and its business day.
-- uses: parsed_export_lines, decoded_export_images
SELECT * EXCLUDE (side), order_id IS NOT NULL AND created_at IS NOT NULL AS keyed,
       strftime(timezone('UTC', coalesce(closed_at, created_at)), '%Y') AS year,
       strftime(timezone('UTC', coalesce(closed_at, created_at)), '%m') AS month,
       strftime(timezone('UTC', coalesce(closed_at, created_at)), '%d') AS day
FROM parsed_export_lines LEFT JOIN (FROM decoded_export_images WHERE side = 'new') USING (line_id)
