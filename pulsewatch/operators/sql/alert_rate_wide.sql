-- Per-minute alert counts of the last hour, one column per method.
SELECT date_trunc('minute', created_ts) AS minute_bucket,
       count(*) FILTER (WHERE method = 'EWMA_Z') AS "EWMA_Z",
       count(*) FILTER (WHERE method = 'IFOR') AS "IFOR",
       count(*) FILTER (WHERE method IS NULL) AS null_method
FROM alert_history
WHERE created_ts >= TIMESTAMPTZ '2024-05-07 23:00:00+00' AND created_ts <= TIMESTAMPTZ '2024-05-08 00:00:00+00'
GROUP BY 1
