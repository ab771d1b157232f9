-- The 100 newest alerts, with no score, source or method filter.
SELECT CAST(row_number() OVER (ORDER BY created_ts DESC, alert_id) AS INTEGER) AS rank,
       alert_id, created_ts, source, key, method, model_version, metric_name, anomaly_type, score, actual_value,
       expected_value, event_ts, details_json
FROM alert_history ORDER BY created_ts DESC, alert_id LIMIT 100
