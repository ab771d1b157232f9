-- digits: 5
-- @include _validated_messages
SELECT source, time_bucket(INTERVAL 10 MINUTE, event_ts) AS window_start,
       quantile_cont((epoch_us(ingest_ts) - epoch_us(event_ts)) / 1e6, 0.5) AS latency_p50_seconds,
       quantile_cont((epoch_us(ingest_ts) - epoch_us(event_ts)) / 1e6, 0.95) AS latency_p95_seconds
FROM silver GROUP BY 1, 2
