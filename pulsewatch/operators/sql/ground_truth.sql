-- @include _validated_messages
SELECT event_id, source, injected_anomaly_type FROM silver WHERE j_injected = 'true'
