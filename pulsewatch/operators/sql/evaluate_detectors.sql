-- digits: 5
-- @include _validated_messages
, ev_grid AS (
  SELECT TIMESTAMPTZ '2024-05-07 23:50:00+00' AS window_start, TIMESTAMPTZ '2024-05-08 00:00:00+00' AS window_end,
         s AS source, m AS method
  FROM unnest(['stock', 'social']) AS a(s), unnest(['EWMA_Z', 'IFOR', 'ALL']) AS b(m)
), ev_rows AS (
  SELECT TIMESTAMPTZ '2024-05-07 23:50:00+00' AS window_start, source, event_ts, ingest_ts FROM silver
  WHERE event_ts >= TIMESTAMPTZ '2024-05-07 23:50:00+00' AND event_ts < TIMESTAMPTZ '2024-05-08 00:00:00+00'
), ev_truth AS (
  SELECT TIMESTAMPTZ '2024-05-07 23:50:00+00' AS window_start, source, event_id FROM silver
  WHERE j_injected = 'true'
    AND event_ts >= TIMESTAMPTZ '2024-05-07 23:50:00+00' AND event_ts < TIMESTAMPTZ '2024-05-08 00:00:00+00'
), ev_alerts AS (
  SELECT TIMESTAMPTZ '2024-05-07 23:50:00+00' AS window_start, source, method, event_id FROM alert_history
  WHERE event_ts >= TIMESTAMPTZ '2024-05-07 23:50:00+00' AND event_ts < TIMESTAMPTZ '2024-05-08 00:00:00+00'
)
-- @include _evaluation
