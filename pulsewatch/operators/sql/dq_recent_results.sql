-- The 100 newest distinct DQ result rows.
WITH d AS (
  SELECT DISTINCT run_id, source, check_name, status, total_rows, failed_rows, created_ts FROM dq_history
)
SELECT CAST(row_number() OVER (ORDER BY created_ts DESC, run_id, check_name) AS INTEGER) AS rank,
       source, check_name, status, total_rows, failed_rows, created_ts
FROM d ORDER BY created_ts DESC, run_id, check_name LIMIT 100
