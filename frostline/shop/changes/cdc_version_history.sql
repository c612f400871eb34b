SELECT change_seq, order_id, customer_id, status, amount, currency, created_at_utc, closed_at_utc,
       row_number() OVER (PARTITION BY order_id ORDER BY change_seq) AS version_no, committed_at AS valid_from,
       valid_to,
       CASE WHEN next_op = 'D' THEN 'delete' WHEN next_op IS NOT NULL THEN 'update' END AS ended_by
FROM (
    SELECT *, lead(committed_at) OVER later AS valid_to, lead(op) OVER later AS next_op
    FROM (SELECT DISTINCT * FROM order_changes WHERE op <> 'D' OR made_by IS DISTINCT FROM 'purge')
    WINDOW later AS (PARTITION BY order_id ORDER BY change_seq)
) WHERE op <> 'D'
