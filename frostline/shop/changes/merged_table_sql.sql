-- uses: newest_order_copies
WITH versions AS (
    SELECT order_id, amount, created_at_utc, closed_at_utc, 'I' AS op, NULL AS change_seq, 0 AS merge_no
    FROM newest_order_copies
    UNION ALL
    SELECT order_id, amount, created_at_utc, closed_at_utc, op, change_seq,
           if(landed_at < TIMESTAMPTZ '2025-04-01 00:00:00+00', 1, 2)
    FROM order_changes WHERE op <> 'D' OR made_by IS DISTINCT FROM 'purge'
), winners AS (
    FROM versions JOIN (VALUES ('base', 0), ('first', 1), ('interrupted', 1), ('second', 2)) t(stage, merges)
      ON merge_no <= merges
    QUALIFY row_number() OVER (PARTITION BY stage, order_id ORDER BY change_seq DESC NULLS LAST) = 1
)
SELECT stage, coalesce(strftime(timezone('UTC', coalesce(closed_at_utc, created_at_utc)), '%Y-%m-%d'), '')
           AS business_day,
       count(*) AS row_count, coalesce(sum(amount), 0)::DECIMAL(38, 2) AS total_amount
FROM winners WHERE op <> 'D' GROUP BY ALL
