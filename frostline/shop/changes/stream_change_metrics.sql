-- uses: change_lags
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', committed_at))) AS hour_start, count(*) AS changes,
       count(*) FILTER (op = 'I') AS inserts, count(*) FILTER (op = 'U') AS updates,
       count(*) FILTER (op = 'D' AND made_by IS DISTINCT FROM 'purge') AS business_deletes,
       count(*) FILTER (op = 'D' AND made_by = 'purge') AS purge_deletes,
       max(lag) AS max_lag_seconds, count(*) FILTER (lag > 3600) AS late_changes
FROM change_lags GROUP BY 1
