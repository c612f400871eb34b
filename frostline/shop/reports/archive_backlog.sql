-- uses: order_line_counts
SELECT date_trunc('month', timezone('UTC', closed_at_utc))::DATE AS month_start, count(*) AS due_orders,
       count(*) FILTER (waiting) AS backlog_orders, coalesce(sum(amount) FILTER (waiting), 0) AS backlog_amount,
       coalesce(sum(lines) FILTER (waiting), 0)::BIGINT AS backlog_lines,
       min(closed_at_utc) FILTER (waiting) AS oldest_closed_at,
       ((epoch_us(TIMESTAMPTZ '2025-07-01 02:00:00+00') - epoch_us(oldest_closed_at)) // 86400000000)::INTEGER
           AS oldest_age_days
FROM (
    SELECT *, NOT EXISTS (FROM archived_orders a
                          WHERE a.order_id = s.order_id AND a.closed_at_utc = s.closed_at_utc) AS waiting
    FROM shop_orders s WHERE closed_at_utc <= TIMESTAMPTZ '2025-04-02 00:00:00+00'
) LEFT JOIN order_line_counts USING (order_id) GROUP BY 1
