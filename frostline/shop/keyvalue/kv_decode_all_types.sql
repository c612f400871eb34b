-- uses: parsed_export_lines
SELECT line_id, if(json_type(image, '$.gift.BOOL') = 'BOOLEAN', (image ->> '$.gift.BOOL') = 'true', NULL) AS gift,
       if(json_type(image, '$.coupon.S') = 'VARCHAR', image ->> '$.coupon.S', NULL) AS coupon,
       CASE WHEN NOT json_exists(image, '$.coupon') THEN 'missing'
            WHEN json_keys(image, '$.coupon') = ['NULL'] THEN 'null'
            WHEN json_keys(image, '$.coupon') = ['S'] THEN 'value' ELSE 'other' END AS coupon_state,
       if(json_type(image, '$.tags.SS') = 'ARRAY',
          [if(json_type(member) = 'VARCHAR', member ->> '$', NULL) FOR member IN json_extract(image, '$.tags.SS[*]')],
          NULL) AS tags,
       if(json_type(image, '$.weights.NS') = 'ARRAY',
          [if(regexp_full_match(member, '"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"'),
              try_cast(member ->> '$' AS DECIMAL(18, 2)), NULL)
           FOR member IN json_extract(image, '$.weights.NS[*]')], NULL) AS weights,
       if(json_type(image, '$.receipt.B') = 'VARCHAR', try(from_base64(image ->> '$.receipt.B')), NULL) AS receipt,
       if(json_type(image, '$.seals.BS') = 'ARRAY',
          [if(json_type(member) = 'VARCHAR', try(from_base64(member ->> '$')), NULL)
           FOR member IN json_extract(image, '$.seals.BS[*]')], NULL) AS seals,
       if(json_type(image, '$.shipping.M.country.S') = 'VARCHAR', image ->> '$.shipping.M.country.S',
          NULL) AS shipping_country,
       if(json_type(image, '$.scans.L') = 'ARRAY', json_array_length(image, '$.scans.L'), NULL)::INTEGER AS scan_count
FROM parsed_export_lines WHERE image IS NOT NULL
