-- unchecked: alert_id, details_json, created_ts
-- layout: alert_id:VARCHAR, source, key, event_id, event_ts, window_start, window_end, metric_name, actual_value, expected_value, score, anomaly_type, details_json:VARCHAR, created_ts:TIMESTAMP, method, model_version, severity_score
-- @include _validated_messages
, ewma_in AS (
  SELECT event_id, source, key, event_ts, value FROM silver
  WHERE event_ts >= TIMESTAMPTZ '2024-05-07 23:30:00+00' AND event_ts < TIMESTAMPTZ '2024-05-08 00:00:00+00'
)
-- @include _ewma
, cands AS (
  SELECT *, CASE source WHEN 'stock' THEN 'price' ELSE 'mentions' END AS metric_name
  FROM ewma WHERE n >= 30 AND i > n - 20 AND abs(z) >= 3.0
), last_alert AS (
  SELECT source, key, metric_name, max(event_ts) AS ts FROM alert_history WHERE method = 'EWMA_Z'
  GROUP BY 1, 2, 3
)
SELECT c.source, c.key, c.event_id, c.event_ts, c.event_ts - INTERVAL 5 MINUTE AS window_start,
       c.event_ts AS window_end, c.metric_name, c.value AS actual_value, c.m AS expected_value, abs(c.z) AS score,
       CASE WHEN c.z > 0 THEN 'spike' ELSE 'drop' END AS anomaly_type, 'EWMA_Z' AS method, 'v1' AS model_version,
       CAST(NULL AS DOUBLE) AS severity_score
FROM cands c LEFT JOIN last_alert a ON c.source = a.source AND c.key = a.key AND c.metric_name = a.metric_name
WHERE a.ts IS NULL OR a.ts < c.event_ts - INTERVAL 2 MINUTE
