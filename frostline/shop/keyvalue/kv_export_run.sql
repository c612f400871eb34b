-- uses: kv_export_archive
WITH RECURSIVE exports AS (
    SELECT export_id, min(export_from) AS starts, max(export_to) AS ends,
           row_number() OVER (ORDER BY ends, export_id) AS turn
    FROM kv_export_lines GROUP BY export_id
), run(turn, export_id, outcome, watermark) AS (
    SELECT 0::BIGINT, NULL::VARCHAR, NULL::VARCHAR, NULL::TIMESTAMPTZ
    UNION ALL
    SELECT e.turn, e.export_id,
           CASE WHEN ends <= r.watermark THEN 'stale'
                WHEN starts IS NOT NULL AND (r.watermark IS NULL OR r.watermark < starts) THEN 'gap'
                ELSE 'committed' END AS verdict,
           if(verdict = 'committed', ends, r.watermark)
    FROM run r JOIN exports e ON e.turn = r.turn + 1
)
SELECT export_id, outcome,
       if(outcome = 'committed', (SELECT count(*) FROM kv_export_archive a WHERE a.export_id = run.export_id),
          0) AS appended_rows, watermark
FROM run WHERE turn > 0
