-- Alerts created in the last hour by source and anomaly type.
SELECT source, anomaly_type, count(*) AS cnt
FROM alert_history
WHERE created_ts >= TIMESTAMPTZ '2024-05-07 23:00:00+00' AND created_ts <= TIMESTAMPTZ '2024-05-08 00:00:00+00'
GROUP BY 1, 2
