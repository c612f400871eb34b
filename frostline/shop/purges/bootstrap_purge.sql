-- uses: bootstrap_verify, order_line_counts
SELECT order_id, (row_number() OVER (ORDER BY order_id) - 1) // 500 + 1 AS batch_no, outcome,
       if(outcome = 'deleted', coalesce(lines, 0), 0) AS deleted_child_rows
FROM (
    SELECT order_id, lines,
           CASE WHEN NOT ok THEN 'refused'
                WHEN order_id IN (SELECT order_id FROM archived_orders
                                  WHERE closed_at_utc <= TIMESTAMPTZ '2024-10-01 09:45:00+00')
                THEN 'deleted' ELSE 'skipped' END AS outcome
    FROM shop_orders LEFT JOIN order_line_counts USING (order_id), bootstrap_verify
    WHERE closed_at_utc <= cutoff
)
