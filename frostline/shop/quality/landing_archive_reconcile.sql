SELECT *, CASE WHEN archived_copies = 0 THEN 'not_published' WHEN landed_copies = 0 THEN 'not_landed'
               ELSE 'copies_differ' END AS finding
FROM (
    SELECT * EXCLUDE (landed), count(*) FILTER (landed) AS landed_copies,
           count(*) FILTER (NOT landed) AS archived_copies
    FROM (SELECT * EXCLUDE (load_file), true AS landed FROM landed_orders
          UNION ALL SELECT * EXCLUDE (archive_batch_id), false FROM archived_orders)
    WHERE closed_at_utc <= TIMESTAMPTZ '2024-10-01 09:45:00+00' GROUP BY ALL
) WHERE landed_copies <> archived_copies
