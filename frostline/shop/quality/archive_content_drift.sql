-- uses: newest_order_copies
SELECT order_id, archive_batch_id,
       concat_ws(',', if(s.customer_id <> a.customer_id, 'customer_id', NULL), if(s.status <> a.status, 'status', NULL),
                 if(s.amount <> a.amount, 'amount', NULL), if(s.currency <> a.currency, 'currency', NULL),
                 if(s.created_at_utc <> a.created_at_utc, 'created_at_utc', NULL),
                 if(s.closed_at_utc IS DISTINCT FROM a.closed_at_utc, 'closed_at_utc', NULL)) AS changed_columns,
       s.amount::DECIMAL(38, 2) - a.amount AS amount_diff
FROM shop_orders s JOIN newest_order_copies a USING (order_id) WHERE changed_columns <> ''
