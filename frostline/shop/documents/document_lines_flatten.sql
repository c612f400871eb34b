-- uses: current_order_documents
SELECT id_type, id_text, line_no::INTEGER AS line_no,
       if(json_type(line, '$.sku') = 'VARCHAR', line ->> '$.sku', NULL) AS sku,
       if(json_type(line, '$.quantity') IN ('BIGINT', 'UBIGINT'), try_cast(line ->> '$.quantity' AS INTEGER),
          NULL) AS quantity,
       if(regexp_full_match(line -> '$.unit_price', '\{"\$numberDecimal":"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"\}'),
          try_cast(line ->> '$.unit_price."$numberDecimal"' AS DECIMAL(18, 2)), NULL) AS unit_price
FROM (SELECT id_type, id_text, unnest(doc -> '$.lines[*]') AS line,
             generate_subscripts(doc -> '$.lines[*]', 1) AS line_no
      FROM current_order_documents)
