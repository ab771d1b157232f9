-- Severity and direction of stored forest alerts from score and details delta.
WITH a AS (
  SELECT alert_id, score,
         CASE WHEN json_valid(details_json) AND json_type(details_json, '$.feature_preview.delta') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(details_json, '$.feature_preview.delta') AS DOUBLE) END AS delta
  FROM alert_history WHERE method = 'IFOR'
)
SELECT alert_id, score, delta,
       CASE WHEN score IS NOT NULL THEN least(1.0, greatest(0.0, 2 * score)) END AS severity,
       CASE WHEN delta > 0 THEN 'spike' ELSE 'drop' END AS anomaly_type
FROM a
