SELECT 'shop_orders' AS feed, timezone('UTC', closed_at_utc)::DATE AS folder_day, count(*) AS total_rows,
       0::BIGINT AS unread_files, min(closed_at_utc) AS min_event_at, max(closed_at_utc) AS max_event_at
FROM archived_orders WHERE closed_at_utc IS NOT NULL GROUP BY folder_day
