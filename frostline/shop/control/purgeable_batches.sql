-- uses: latest_batch_rows
SELECT archive_batch_id, feed, published_at, published_at + to_hours(24 * grace_period_days::BIGINT) AS due_at,
       CASE WHEN legal_hold THEN 'held' WHEN due_at IS NULL THEN 'unknown'
            WHEN due_at > TIMESTAMPTZ '2025-07-01 02:00:00+00' THEN 'in_grace' ELSE 'purgeable' END AS decision
FROM latest_batch_rows LEFT JOIN retention_policies USING (feed) WHERE status IN ('PUBLISHED', 'GRACE_PERIOD')
