-- uses: dated_source_orders
SELECT order_id, amount, closed_at_utc,
       CASE WHEN closed_at_utc <= TIMESTAMPTZ '2024-10-01 09:45:00+00' THEN 1
            WHEN closed_at_utc <= TIMESTAMPTZ '2024-10-02 00:00:00+00' THEN 2
            WHEN closed_at_utc <= TIMESTAMPTZ '2024-11-13 00:00:00+00' THEN 3
            WHEN closed_at_utc <= TIMESTAMPTZ '2024-11-14 00:00:00+00' THEN 4 ELSE 5 END AS run_no,
       year, month, day
FROM dated_source_orders WHERE closed_at_utc <= TIMESTAMPTZ '2024-11-15 00:00:00+00'
