SELECT *, TIMESTAMPTZ '2025-04-02 02:00:00+00' AS cutoff
FROM shop_orders WHERE closed_at_utc <= TIMESTAMPTZ '2025-04-02 02:00:00+00'
