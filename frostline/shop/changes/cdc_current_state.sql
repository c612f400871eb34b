-- uses: latest_changes
SELECT order_id, customer_id, status, amount, currency, created_at_utc, closed_at_utc, change_seq, committed_at
FROM latest_changes WHERE op <> 'D'
