-- @include _validated_messages
, ewma_in AS (SELECT event_id, source, key, event_ts, value FROM silver)
-- @include _ewma
SELECT event_id, source, key, event_ts, value, pm AS prior_mean, sqrt(pv) AS prior_std, prior_z AS z FROM ewma
