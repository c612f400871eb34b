WITH sides AS (
    SELECT *, timezone('UTC', closed_at_utc)::DATE AS closed_day
    FROM (SELECT DISTINCT * EXCLUDE (load_file), true AS staged FROM landed_orders
          UNION ALL SELECT *, false FROM shop_orders)
    WHERE closed_at_utc <= TIMESTAMPTZ '2024-10-01 09:45:00+00'
), totals AS (
    SELECT closed_day, bool_and(agree) AS totals_equal
    FROM (SELECT closed_day, sum(if(staged, 1, -1)) = 0 AND sum(if(staged, amount, -amount)) = 0 AS agree
          FROM sides GROUP BY closed_day, status, currency)
    GROUP BY closed_day
), days AS (
    SELECT closed_day, count(*) FILTER (staged) AS staged_rows, count(*) FILTER (NOT staged) AS source_rows,
           count(DISTINCT order_id) FILTER (staged) = staged_rows AS keys_unique,
           staged_rows = source_rows AS counts_equal,
           coalesce(min(closed_at_utc) FILTER (staged) = min(closed_at_utc) FILTER (NOT staged)
                    AND max(closed_at_utc) FILTER (staged) = max(closed_at_utc) FILTER (NOT staged)
                    AND min(order_id) FILTER (staged) = min(order_id) FILTER (NOT staged)
                    AND max(order_id) FILTER (staged) = max(order_id) FILTER (NOT staged), false) AS bounds_equal
    FROM sides GROUP BY closed_day
)
SELECT *, if(keys_unique AND counts_equal AND bounds_equal AND totals_equal, 'PUBLISHED', 'VALIDATION_FAILED') AS state,
       if(state = 'PUBLISHED', staged_rows, 0) AS published_rows, staged_rows - published_rows AS quarantined_rows
FROM days JOIN totals USING (closed_day)
