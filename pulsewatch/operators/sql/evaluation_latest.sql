-- Latest evaluation run per (source, method); a null method is its own group.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source, method ORDER BY created_ts DESC, run_id DESC) AS rn
  FROM evaluation_history
)
SELECT source, method, run_id, eps, latency_p50_seconds, latency_p95_seconds, tp, fp, fn, precision, recall, f1,
       created_ts, details_json
FROM ranked WHERE rn = 1
