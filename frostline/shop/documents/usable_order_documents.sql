-- The records that name their document, with their decoded fields and the id that they renew.
-- uses: parsed_order_documents
WITH ids AS (
    SELECT log_pos, field, id_type, json_extract_string(doc, '$.' || field || path) AS id_text
    FROM parsed_order_documents, unnest(['_id', 'renews']) fields(field),
         (VALUES ('oid', '."$oid"', 1), ('long', '."$numberLong"', 1), ('string', '', 0)) forms(id_type, path, members)
    WHERE json_type(doc, '$.' || field || path) = 'VARCHAR' AND len(json_keys(doc, '$.' || field)) = members
), times AS (
    SELECT log_pos, field,
           CASE WHEN regexp_full_match(date,
                                       '"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)"')
                THEN try_cast(date ->> '$' AS TIMESTAMPTZ)
                WHEN regexp_full_match(date, '\{"\$numberLong":"[+-]?\d+"\}')
                THEN try(timezone('UTC', epoch_ms((date ->> '$."$numberLong"')::BIGINT))) END AS instant
    FROM (SELECT log_pos, field, json_extract(doc, '$.' || field || '."$date"') AS date
          FROM parsed_order_documents, unnest(['created_at', 'updated_at', 'closed_at']) fields(field)
          WHERE len(json_keys(doc, '$.' || field)) = 1)
)
SELECT i.id_type, i.id_text,
       if(json_type(doc, '$.customer.id') = 'VARCHAR', doc ->> '$.customer.id', NULL) AS customer_id,
       if(json_type(doc, '$.status') = 'VARCHAR', doc ->> '$.status', NULL) AS status,
       if(regexp_full_match(doc -> '$.amount', '\{"\$numberDecimal":"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"\}'),
          try_cast(doc ->> '$.amount."$numberDecimal"' AS DECIMAL(18, 2)), NULL) AS amount,
       if(json_type(doc, '$.currency') = 'VARCHAR', doc ->> '$.currency', NULL) AS currency,
       (SELECT instant FROM times t WHERE t.log_pos = d.log_pos AND field = 'created_at') AS created_at,
       (SELECT instant FROM times t WHERE t.log_pos = d.log_pos AND field = 'updated_at') AS updated_at,
       (SELECT instant FROM times t WHERE t.log_pos = d.log_pos AND field = 'closed_at') AS closed_at,
       if(json_type(doc, '$.signature."$binary".base64') = 'VARCHAR',
          try(from_base64(doc ->> '$.signature."$binary".base64')), NULL) AS signature,
       d.log_pos, op, doc, r.id_type AS renews_type, r.id_text AS renews_text
FROM parsed_order_documents d JOIN ids i ON i.log_pos = d.log_pos AND i.field = '_id'
LEFT JOIN ids r ON r.log_pos = d.log_pos AND r.field = 'renews'
