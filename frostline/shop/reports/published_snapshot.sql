-- uses: latest_batch_rows
SELECT a.* FROM archived_orders a JOIN latest_batch_rows USING (archive_batch_id) WHERE visible
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY archive_batch_id DESC) = 1
