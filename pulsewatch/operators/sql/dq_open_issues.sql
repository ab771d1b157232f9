-- The newest 50 failing or warning checks among the latest results.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source, check_name ORDER BY created_ts DESC, run_id DESC) AS rn
  FROM dq_history
), issues AS (
  SELECT * FROM ranked WHERE rn = 1 AND status IN ('FAIL', 'WARN')
)
SELECT CAST(row_number() OVER (ORDER BY created_ts DESC, source, check_name) AS INTEGER) AS rank,
       source, check_name, status, total_rows, failed_rows, created_ts
FROM issues ORDER BY created_ts DESC, source, check_name LIMIT 50
