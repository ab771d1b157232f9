-- Source x method matrices of the latest evaluation results.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source, method ORDER BY created_ts DESC, run_id DESC) AS rn
  FROM evaluation_history
), latest AS (
  SELECT * FROM ranked WHERE rn = 1 AND method IN ('EWMA_Z', 'IFOR', 'ALL')
), long AS (
  SELECT source, method, 'f1' AS metric, f1 AS value FROM latest
  UNION ALL SELECT source, method, 'precision', precision FROM latest
  UNION ALL SELECT source, method, 'recall', recall FROM latest
  UNION ALL SELECT source, method, 'alerts',
    CASE WHEN json_valid(details_json) AND json_type(details_json, '$.pred_alert_count') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(details_json, '$.pred_alert_count') AS DOUBLE) END FROM latest
  UNION ALL SELECT source, method, 'latency_p50', latency_p50_seconds FROM latest
  UNION ALL SELECT source, method, 'latency_p95', latency_p95_seconds FROM latest
)
SELECT source, metric,
       max(CASE WHEN method = 'EWMA_Z' THEN value END) AS "EWMA_Z",
       max(CASE WHEN method = 'IFOR' THEN value END) AS "IFOR",
       max(CASE WHEN method = 'ALL' THEN value END) AS "ALL"
FROM long GROUP BY source, metric
