-- @include _validated_messages
, ewma_in AS (SELECT event_id, source, key, event_ts, value FROM silver)
-- @include _ewma
SELECT event_id, source, key, event_ts, value, m AS ewma_mean, ewma_std, z FROM ewma
