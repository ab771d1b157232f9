-- All alerts per minute of creation over the last hour.
SELECT date_trunc('minute', created_ts) AS minute_bucket, count(*) AS alert_count
FROM alert_history
WHERE created_ts >= TIMESTAMPTZ '2024-05-07 23:00:00+00' AND created_ts <= TIMESTAMPTZ '2024-05-08 00:00:00+00'
GROUP BY 1
