-- Each order's change with the greatest position, leaving out purge deletes.
FROM order_changes WHERE op <> 'D' OR made_by IS DISTINCT FROM 'purge'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_seq DESC) = 1
