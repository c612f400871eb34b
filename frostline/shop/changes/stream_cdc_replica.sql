-- uses: latest_changes
SELECT order_id, customer_id, status, amount, currency, created_at_utc, closed_at_utc, change_seq,
       CASE WHEN op <> 'D' THEN 'live' WHEN made_by = 'purge' THEN 'purged' ELSE 'deleted' END AS row_state
FROM latest_changes
