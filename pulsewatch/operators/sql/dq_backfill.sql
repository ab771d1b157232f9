-- unchecked: run_id, details_json, created_ts
-- layout: run_id:VARCHAR, window_start, window_end, source, check_name, status, total_rows, failed_rows, details_json:VARCHAR, created_ts:TIMESTAMP
-- @include _validated_messages
, dq_rows AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start, source, event_id, event_ts, ingest_ts, key, value
  FROM silver WHERE event_ts >= TIMESTAMPTZ '2024-05-06 00:00:00+00' AND event_ts < TIMESTAMPTZ '2024-05-08 00:00:00+00'
), dq_grid AS (
  SELECT w AS window_start, w + INTERVAL 5 MINUTE AS window_end, s AS source
  FROM unnest(generate_series(TIMESTAMPTZ '2024-05-06 00:00:00+00', TIMESTAMPTZ '2024-05-07 23:55:00+00',
                              INTERVAL 5 MINUTE)) AS t(w), unnest(['stock', 'social']) AS u(s)
)
-- @include _dq_checks
