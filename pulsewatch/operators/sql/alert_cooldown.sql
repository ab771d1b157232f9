-- @include _validated_messages
, ewma_in AS (SELECT event_id, source, key, event_ts, value FROM silver)
-- @include _ewma
, cands AS (
  SELECT event_id, source, key, event_ts, CASE source WHEN 'stock' THEN 'price' ELSE 'mentions' END AS metric_name, z
  FROM ewma WHERE i >= 30 AND abs(z) >= 3.0
), last_alert AS (
  SELECT source, key, metric_name, max(event_ts) AS ts FROM alert_history WHERE method = 'EWMA_Z'
  GROUP BY 1, 2, 3
)
SELECT c.* FROM cands c LEFT JOIN last_alert a ON c.source = a.source AND c.key = a.key AND c.metric_name = a.metric_name
WHERE a.ts IS NULL OR a.ts < c.event_ts - INTERVAL 2 MINUTE
