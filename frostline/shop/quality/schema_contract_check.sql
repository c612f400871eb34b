WITH proposed(column_name, expected_type) AS (
    VALUES ('order_id', 'string'), ('customer_id', 'string'), ('status', 'string'), ('amount', 'decimal(20,4)'),
           ('currency', 'string'),
           ('created_at_utc', 'timestamp'), ('closed_at_utc', 'timestamp'), ('archive_batch_id', 'string')
), null_counts AS (
    SELECT 'shop_orders' AS table_name, *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS '\0' FROM shop_orders) ON COLUMNS(*))
    UNION ALL SELECT 'landed_orders', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS '\0' FROM landed_orders) ON COLUMNS(*))
    UNION ALL SELECT 'archived_orders', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS '\0' FROM archived_orders) ON COLUMNS(*))
    UNION ALL SELECT 'order_changes', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS '\0' FROM order_changes) ON COLUMNS(*))
), actual AS (
    SELECT n.table_name, column_name, value AS null_rows,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                ELSE lower(data_type) END AS actual_type
    FROM null_counts n JOIN information_schema.columns c ON c.table_name = n.table_name AND column_name = name
)
SELECT table_name, column_name, expected_type, actual_type,
       CASE WHEN actual_type IS NULL THEN 'missing' WHEN expected_type IS NULL THEN 'added'
            WHEN actual_type <> expected_type THEN 'retyped' ELSE 'ok' END AS finding,
       null_rows, finding IN ('missing', 'retyped') AS blocks_publish
FROM (SELECT * FROM (SELECT DISTINCT table_name FROM actual), proposed) FULL JOIN actual USING (table_name, column_name)
