-- uses: latest_business_changes, newest_order_copies
SELECT *, timezone('UTC', coalesce(closed_at_utc, created_at_utc))::DATE AS business_day
FROM (
    SELECT order_id, customer_id, status, amount, currency, created_at_utc, closed_at_utc, change_seq
    FROM latest_business_changes WHERE op <> 'D'
    UNION ALL
    SELECT * EXCLUDE (archive_batch_id), NULL
    FROM newest_order_copies ANTI JOIN latest_business_changes USING (order_id)
)
