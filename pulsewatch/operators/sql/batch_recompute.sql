-- unchecked: computed_ts
-- layout: window_start, source, key, count, avg_value, min_value, max_value, computed_ts:TIMESTAMP
-- @include _validated_messages
SELECT time_bucket(INTERVAL 1 MINUTE, event_ts) AS window_start, source, key, count(*) AS count,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM silver
WHERE event_ts >= TIMESTAMPTZ '2024-05-07 18:00:00+00' AND event_ts < TIMESTAMPTZ '2024-05-08 00:00:00+00'
GROUP BY 1, 2, 3
