-- The declared attributes of each line's new side (its image, else its keys) and of its old image.
-- uses: parsed_export_lines
WITH sides AS (
    SELECT line_id, 'new' AS side, coalesce(image, item_keys) AS part, image IS NULL AS keys_only
    FROM parsed_export_lines
    UNION ALL SELECT line_id, 'old', old_image, false FROM parsed_export_lines
), texts AS (
    SELECT line_id, side, name,
           if(json_type(part, path) = 'VARCHAR' AND len(json_keys(part, '$.' || name)) = 1
              AND (NOT keys_only OR name IN ('order_id', 'created_at')), json_extract_string(part, path), NULL) AS text
    FROM sides, (SELECT name, '$.' || name || if(name = 'amount', '.N', '.S') AS path
                 FROM unnest(['order_id', 'created_at', 'updated_at', 'closed_at', 'customer_id', 'status', 'amount',
                              'currency']) t(name))
    WHERE part IS NOT NULL
), typed AS (
    SELECT *, if(regexp_full_match(text,
                                   '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)'),
                 try_cast(text AS TIMESTAMPTZ), NULL) AS instant,
           if(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(text AS DECIMAL(18, 2)),
              NULL) AS number
    FROM texts
)
SELECT line_id, side, max(text) FILTER (name = 'order_id') AS order_id,
       max(instant) FILTER (name = 'created_at') AS created_at,
       max(instant) FILTER (name = 'updated_at') AS updated_at, max(instant) FILTER (name = 'closed_at') AS closed_at,
       max(text) FILTER (name = 'customer_id') AS customer_id, max(text) FILTER (name = 'status') AS status,
       max(number) FILTER (name = 'amount') AS amount, max(text) FILTER (name = 'currency') AS currency
FROM typed GROUP BY line_id, side
