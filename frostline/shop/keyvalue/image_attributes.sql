-- One row per top-level attribute of each image.
-- uses: parsed_export_lines
SELECT line_id, export_to, unnest(json_keys(image)) AS attribute, unnest(json_extract(image, '$.*')) AS content
FROM parsed_export_lines WHERE image IS NOT NULL
