-- Evaluation runs created in the two hours up to 2024-05-08 00:00 UTC, newest first.
WITH r AS (
  SELECT * FROM evaluation_history
  WHERE created_ts >= TIMESTAMPTZ '2024-05-07 22:00:00+00' AND created_ts <= TIMESTAMPTZ '2024-05-08 00:00:00+00'
)
SELECT CAST(row_number() OVER (ORDER BY created_ts DESC, run_id) AS INTEGER) AS rank,
       run_id, created_ts, source, method, eps, latency_p50_seconds, latency_p95_seconds, tp, fp, fn,
       precision, recall, f1, details_json
FROM r ORDER BY created_ts DESC, run_id LIMIT 300
