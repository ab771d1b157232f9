-- unchecked: last_updated_ts
-- layout: window_start, source, key, count, avg_value, min_value, max_value, last_updated_ts:TIMESTAMP
-- @include _validated_messages
SELECT time_bucket(INTERVAL 1 MINUTE, event_ts) AS window_start, source, key, count(*) AS count,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM silver GROUP BY 1, 2, 3
