-- Score and numeric details severity of the alerts the default alert search returns.
WITH s AS (SELECT * FROM alert_history ORDER BY created_ts DESC, alert_id LIMIT 100)
SELECT alert_id, score,
       CASE WHEN json_valid(details_json) AND json_type(details_json, '$.severity_score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(details_json, '$.severity_score') AS DOUBLE) END AS severity
FROM s
