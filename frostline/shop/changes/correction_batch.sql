-- uses: latest_business_changes, newest_order_copies
SELECT * FROM (
    SELECT c.order_id, c.customer_id, c.status, c.amount, c.currency, c.created_at_utc, c.closed_at_utc, change_seq,
           CASE WHEN op = 'D' THEN if(a.order_id IS NULL, NULL, 'delete')
                WHEN a.order_id IS NULL THEN if(c.closed_at_utc <= TIMESTAMPTZ '2025-03-01 00:00:00+00', 'insert', NULL)
                WHEN (c.customer_id, c.status, c.amount, c.currency, c.created_at_utc, c.closed_at_utc) IS DISTINCT FROM
                     (a.customer_id, a.status, a.amount, a.currency, a.created_at_utc, a.closed_at_utc)
                         THEN 'update' END AS correction,
           archive_batch_id AS replaces_batch_id
    FROM latest_business_changes c LEFT JOIN newest_order_copies a ON c.order_id = a.order_id
) WHERE correction IS NOT NULL
