-- uses: latest_changes
SELECT * FROM (
    SELECT c.order_id, change_seq, committed_at,
           CASE WHEN op = 'D' THEN if(s.order_id IS NULL, NULL, 'not_deleted')
                WHEN s.order_id IS NULL THEN 'not_in_source'
                WHEN (c.customer_id, c.status, c.amount, c.currency, c.created_at_utc, c.closed_at_utc) IS DISTINCT FROM
                     (s.customer_id, s.status, s.amount, s.currency, s.created_at_utc, s.closed_at_utc)
                         THEN 'stale' END AS problem
    FROM latest_changes c LEFT JOIN shop_orders s ON c.order_id = s.order_id
) WHERE problem IS NOT NULL
