-- uses: decoded_export_lines, kv_quarantine
WITH texts AS (
    SELECT d.*, q.reason AS first_reason,
           if(json_type(image, '$.amount.S') = 'VARCHAR', image ->> '$.amount.S', '') AS amount_text,
           if(json_type(image, '$.updated_at.N') = 'VARCHAR', image ->> '$.updated_at.N', '') AS updated_text,
           if(json_type(image, '$.closed_at.N') = 'VARCHAR', image ->> '$.closed_at.N', '') AS closed_text
    FROM decoded_export_lines d JOIN kv_quarantine q USING (line_id)
), lenient AS (
    SELECT * REPLACE (
        coalesce(amount, try_cast(regexp_extract(amount_text, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
                                  AS DECIMAL(18, 2))) AS amount,
        coalesce(updated_at, to_timestamp(try_cast(regexp_extract(updated_text, '^\d{1,10}$') AS BIGINT)))
            AS updated_at,
        coalesce(closed_at, to_timestamp(try_cast(regexp_extract(closed_text, '^\d{1,10}$') AS BIGINT))) AS closed_at
    ) FROM texts
), judged AS (
    SELECT *, CASE WHEN first_reason IN ('unreadable', 'no_record', 'bad_key') THEN first_reason
                   WHEN updated_at IS NULL AND json_keys(image, '$.updated_at') <> ['NULL']
                     OR closed_at IS NULL AND json_keys(image, '$.closed_at') <> ['NULL'] THEN 'bad_time'
                   WHEN amount IS NULL THEN 'bad_amount'
                   WHEN customer_id IS NULL OR status IS NULL OR currency IS NULL THEN 'missing_required' END AS reason
    FROM lenient
)
SELECT line_id, j.export_id, j.first_reason, j.reason, r.order_id, r.created_at, r.updated_at, r.closed_at,
       r.customer_id, r.status, r.amount, r.currency
FROM judged j LEFT JOIN (FROM judged WHERE reason IS NULL) r USING (line_id)
