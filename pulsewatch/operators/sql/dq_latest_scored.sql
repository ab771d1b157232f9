-- Latest DQ result per (source, check_name) with its numeric score.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source, check_name ORDER BY created_ts DESC, run_id DESC) AS rn
  FROM dq_history
)
SELECT source, check_name, status, total_rows, failed_rows, details_json, created_ts,
       CASE status WHEN 'PASS' THEN 1.0 WHEN 'WARN' THEN 0.5 ELSE 0.0 END::DOUBLE AS score
FROM ranked WHERE rn = 1
