-- Each change once, with the whole seconds that it took to land.
SELECT DISTINCT change_seq, op, made_by, committed_at, (epoch_us(landed_at) - epoch_us(committed_at)) // 1000000 AS lag
FROM order_changes
