-- uses: decoded_export_lines
SELECT export_id, order_id, created_at, updated_at, closed_at, customer_id, status, amount, currency, year, month, day
FROM decoded_export_lines WHERE keyed AND image IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY export_id, order_id, created_at
                           ORDER BY export_to DESC, updated_at DESC NULLS LAST, line_id DESC) = 1
