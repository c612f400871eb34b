WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY closed_at_utc, order_id) - 1 AS p, count(*) OVER () AS n
    FROM shop_orders WHERE closed_at_utc <= TIMESTAMPTZ '2025-04-02 00:00:00+00'
)
SELECT (1 + 8 * p // n)::INTEGER AS chunk_no, count(*) AS row_count, sum(amount) AS total_amount,
       arg_min(closed_at_utc, p) AS first_closed_at, arg_min(order_id, p) AS first_order_id,
       arg_max(closed_at_utc, p) AS last_closed_at, arg_max(order_id, p) AS last_order_id
FROM placed GROUP BY 1
