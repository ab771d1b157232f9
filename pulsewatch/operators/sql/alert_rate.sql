-- Alerts per minute of creation by method over the hour up to 2024-05-08 00:00 UTC.
SELECT date_trunc('minute', created_ts) AS minute_bucket, method AS group_value, count(*) AS alert_count
FROM alert_history
WHERE created_ts >= TIMESTAMPTZ '2024-05-07 23:00:00+00' AND created_ts <= TIMESTAMPTZ '2024-05-08 00:00:00+00'
GROUP BY 1, 2
