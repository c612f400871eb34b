SELECT TIMESTAMPTZ '2024-10-01 09:45:00+00' AS cutoff, s.*, a.*, archive_rows - archive_keys AS duplicate_archive_rows,
       source_keys - archive_keys AS missing_keys,
       source_keys <= archive_keys AND source_amount <= archive_amount AND (archive_keys > 0 OR source_rows = 0) AS ok
FROM (SELECT count(*) AS source_rows, count(DISTINCT order_id) AS source_keys, coalesce(sum(amount), 0) AS source_amount
      FROM shop_orders WHERE closed_at_utc <= TIMESTAMPTZ '2024-10-01 09:45:00+00') s,
     (SELECT count(*) AS archive_rows, count(DISTINCT order_id) AS archive_keys,
             coalesce(sum(amount), 0) AS archive_amount
      FROM archived_orders WHERE closed_at_utc <= TIMESTAMPTZ '2024-10-01 09:45:00+00') a
