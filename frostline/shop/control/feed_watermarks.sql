-- Each policy with its feed's watermark.
SELECT *, (SELECT max(high_watermark) FROM batch_log l WHERE l.feed = p.feed AND status = 'PUBLISHED') AS watermark
FROM retention_policies p
