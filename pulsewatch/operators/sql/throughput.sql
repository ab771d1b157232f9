-- @include _validated_messages
SELECT source, time_bucket(INTERVAL 10 MINUTE, event_ts) AS window_start, count(*) AS throughput_events,
       count(*) / 600.0 AS eps
FROM silver GROUP BY 1, 2
