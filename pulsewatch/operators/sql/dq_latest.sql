-- Latest result of each check per source with its details.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source, check_name ORDER BY created_ts DESC, run_id DESC) AS rn
  FROM dq_history
)
SELECT source, check_name, status, total_rows, failed_rows, details_json, created_ts
FROM ranked WHERE rn = 1 ORDER BY source, check_name
