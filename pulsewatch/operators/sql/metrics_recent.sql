-- Pipeline counters of the 30 minutes up to 2024-05-08 00:00 UTC, newest first.
WITH r AS (
  SELECT * FROM metric_history
  WHERE metric_ts >= TIMESTAMPTZ '2024-05-07 23:30:00+00' AND metric_ts <= TIMESTAMPTZ '2024-05-08 00:00:00+00'
)
SELECT CAST(row_number() OVER (ORDER BY metric_ts DESC, metric_name) AS INTEGER) AS rank,
       metric_ts, metric_name, metric_value, labels_json
FROM r ORDER BY metric_ts DESC, metric_name LIMIT 200
