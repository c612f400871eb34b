-- uses: daily_window_verify, order_line_counts
SELECT order_id, window_to, (row_number() OVER (PARTITION BY window_to ORDER BY order_id) - 1) // 500 + 1 AS batch_no,
       coalesce(lines, 0) AS deleted_child_rows
FROM shop_orders LEFT JOIN order_line_counts USING (order_id)
JOIN daily_window_verify ON closed_at_utc > window_to - INTERVAL 24 HOUR AND closed_at_utc <= window_to
WHERE verdict = 'passed'
