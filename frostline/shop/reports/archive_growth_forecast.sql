-- uses: newest_order_copies
WITH volume AS (
    SELECT timezone('UTC', closed_at_utc)::DATE - DATE '2024-01-01' AS x, count(DISTINCT order_id) AS orders,
           count(DISTINCT (order_id, order_item_id)) FILTER (order_item_id IS NOT NULL) AS lines
    FROM newest_order_copies LEFT JOIN archived_order_items USING (order_id) GROUP BY 1
), fits AS (
    SELECT entity, regr_slope(y, x) AS daily_slope, regr_intercept(y, x) AS intercept
    FROM (SELECT x, entity, coalesce(if(entity = 'orders', orders, lines), 0) AS y
          FROM range(425) days(x) LEFT JOIN volume USING (x), (VALUES ('orders'), ('lines')) entities(entity))
    GROUP BY entity
)
SELECT entity, date_trunc('month', DATE '2024-01-01' + x::INTEGER)::DATE AS month_start, daily_slope,
       greatest(sum(intercept + daily_slope * x), 0) AS forecast_rows
FROM fits, range(425, 425 + 365) ahead(x) GROUP BY 1, 2, 3
