-- unchecked: alert_id, details_json, created_ts
-- layout: alert_id:VARCHAR, source, key, event_id, event_ts, window_start, window_end, metric_name, actual_value, expected_value, score, anomaly_type, details_json:VARCHAR, created_ts:TIMESTAMP, method, model_version, severity_score
-- @include _validated_messages
, ewma_in AS (SELECT event_id, source, key, event_ts, value FROM silver)
-- @include _ewma
, cands AS (
  SELECT *, row_number() OVER (PARTITION BY source, key ORDER BY event_ts, event_id) AS c
  FROM ewma WHERE i >= 30 AND abs(z) >= 3.0
), chain AS (
  SELECT source, key, c, event_id, event_ts AS last_alert, TRUE AS kept FROM cands WHERE c = 1
  UNION ALL
  SELECT n.source, n.key, n.c, n.event_id,
         CASE WHEN epoch_us(n.event_ts) - epoch_us(ch.last_alert) > 120000000 THEN n.event_ts ELSE ch.last_alert END,
         epoch_us(n.event_ts) - epoch_us(ch.last_alert) > 120000000
  FROM chain ch JOIN cands n ON n.source = ch.source AND n.key = ch.key AND n.c = ch.c + 1
)
SELECT c.source, c.key, c.event_id, c.event_ts, c.event_ts - INTERVAL 5 MINUTE AS window_start,
       c.event_ts AS window_end, CASE c.source WHEN 'stock' THEN 'price' ELSE 'mentions' END AS metric_name,
       c.value AS actual_value, c.m AS expected_value, abs(c.z) AS score,
       CASE WHEN c.z > 0 THEN 'spike' ELSE 'drop' END AS anomaly_type, 'EWMA_Z' AS method, 'v1' AS model_version,
       CAST(NULL AS DOUBLE) AS severity_score
FROM cands c JOIN chain ch ON c.source = ch.source AND c.key = ch.key AND c.c = ch.c
WHERE ch.kept
