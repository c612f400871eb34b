WITH counted AS (
    SELECT order_id, count(s.sku) AS source_lines, count(a.archived) AS archive_lines,
           count(*) - count(a.archived) AS missing_lines
    FROM shop_order_items s
    FULL JOIN (SELECT DISTINCT order_id, order_item_id, true AS archived FROM archived_order_items) a
        USING (order_id, order_item_id)
    GROUP BY order_id
)
SELECT * FROM (
    SELECT order_id,
           if(order_id IN (SELECT order_id FROM archived_orders), if(missing_lines > 0, 'lines_missing', NULL),
                        if(archive_lines > 0, 'orphan_lines', NULL)) AS problem, source_lines, archive_lines,
                        missing_lines
    FROM counted
) WHERE problem IS NOT NULL
