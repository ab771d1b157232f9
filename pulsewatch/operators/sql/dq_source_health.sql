-- Health score and status counts per source from the latest check results.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source, check_name ORDER BY created_ts DESC, run_id DESC) AS rn
  FROM dq_history
), latest AS (
  SELECT *, CASE status WHEN 'PASS' THEN 1.0 WHEN 'WARN' THEN 0.5 ELSE 0.0 END AS score FROM ranked WHERE rn = 1
)
SELECT source,
       CAST(round(100 * avg(score)) AS INTEGER) AS health_score_0_100,
       CAST(count(*) FILTER (WHERE status = 'PASS') AS INTEGER) AS pass_checks,
       CAST(count(*) FILTER (WHERE status = 'WARN') AS INTEGER) AS warn_checks,
       CAST(count(*) FILTER (WHERE status = 'FAIL') AS INTEGER) AS fail_checks,
       max(created_ts) AS last_run_ts
FROM latest GROUP BY source
