SELECT customer_id, sha256('archive-v1:' || nullif(trim(full_name, ' '), '')) AS name_token,
       sha256('archive-v1:' || nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                'abcdefghijklmnopqrstuvwxyz'), '')) AS email_token,
       country, created_at_utc
FROM shop_customers
