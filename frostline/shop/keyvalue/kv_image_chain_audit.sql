-- uses: decoded_export_lines, decoded_export_images
WITH kept AS (
    FROM decoded_export_lines WHERE keyed
    QUALIFY row_number() OVER (PARTITION BY order_id, created_at, export_to
                               ORDER BY updated_at DESC NULLS LAST, line_id DESC) = 1
), chained AS (
    SELECT *, lag(line_id) OVER (PARTITION BY order_id, created_at ORDER BY export_to) AS previous_line_id FROM kept
)
SELECT * FROM (
    SELECT c.line_id, c.order_id, c.created_at, c.export_id, c.previous_line_id,
           CASE WHEN p.image IS NULL THEN if(o.side IS NULL, NULL, 'unexpected_old')
                WHEN o.side IS NULL THEN 'missing_old'
                WHEN (o.order_id, o.created_at, o.updated_at, o.closed_at, o.customer_id, o.status, o.amount,
                      o.currency) IS DISTINCT FROM
                     (p.order_id, p.created_at, p.updated_at, p.closed_at, p.customer_id, p.status, p.amount,
                      p.currency)
                THEN 'different' END AS problem
    FROM chained c LEFT JOIN kept p ON p.line_id = c.previous_line_id
    LEFT JOIN decoded_export_images o ON o.line_id = c.line_id AND o.side = 'old'
    WHERE c.export_from IS NOT NULL
) WHERE problem IS NOT NULL
