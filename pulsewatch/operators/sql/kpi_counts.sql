-- @include _validated_messages
SELECT
  (SELECT count(*) FROM reasons WHERE "timestamp" >= TIMESTAMPTZ '2024-05-07 23:55:00+00'
     AND "timestamp" <= TIMESTAMPTZ '2024-05-08 00:00:00+00') AS bronze_5m,
  (SELECT count(*) FROM silver WHERE ingest_ts >= TIMESTAMPTZ '2024-05-07 23:55:00+00'
     AND ingest_ts <= TIMESTAMPTZ '2024-05-08 00:00:00+00') AS silver_5m,
  (SELECT count(DISTINCT (time_bucket(INTERVAL 1 MINUTE, event_ts), source, key)) FROM silver
     WHERE time_bucket(INTERVAL 1 MINUTE, event_ts) >= TIMESTAMPTZ '2024-05-07 23:00:00+00'
       AND time_bucket(INTERVAL 1 MINUTE, event_ts) <= TIMESTAMPTZ '2024-05-08 00:00:00+00') AS gold_60m
