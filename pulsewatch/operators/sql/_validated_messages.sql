-- Shared prefix: every distinct message with its first failed validation rule
-- (reason) and the silver fields of valid ones.  Continued by each statement.
WITH RECURSIVE msg AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value
  FROM raw_messages
), txt AS (
  SELECT *, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS payload FROM msg
), obj AS (
  SELECT *,
    CASE WHEN payload IS NOT NULL AND regexp_matches(payload, '^[ \t\r\n]*\{') AND json_valid(payload)
              AND NOT regexp_matches(payload, '[\[:,]\s*-?(NaN|Infinity)\s*[,}\]]')
              AND len(json_keys(payload)) = len(list_distinct(json_keys(payload)))
         THEN payload END AS doc
  FROM txt
), f AS (
  SELECT *,
    json_extract(doc, '$.event_id') AS j_id, json_type(doc, '$.event_id') AS t_id,
    json_extract(doc, '$.source') AS j_src, json_type(doc, '$.source') AS t_src,
    json_extract(doc, '$.event_ts') AS j_ts, json_type(doc, '$.event_ts') AS t_ts,
    json_extract_string(doc, '$.event_ts') AS s_ts,
    json_extract_string(doc, '$.source') AS s_src,
    CASE json_extract_string(doc, '$.source') WHEN 'stock' THEN 'symbol' WHEN 'social' THEN 'topic' END AS key_field,
    CASE json_extract_string(doc, '$.source') WHEN 'stock' THEN 'price' WHEN 'social' THEN 'mentions' END AS value_field
  FROM obj
), g AS (
  SELECT *,
    json_extract(doc, '$.' || key_field) AS j_key, json_type(doc, '$.' || key_field) AS t_key,
    json_extract_string(doc, '$.' || key_field) AS s_key,
    json_extract(doc, '$.' || value_field) AS j_val, json_type(doc, '$.' || value_field) AS t_val,
    json_extract_string(doc, '$.' || value_field) AS s_val
  FROM f
), h AS (
  SELECT *,
    CASE WHEN t_ts = 'VARCHAR'
              AND regexp_full_match(s_ts, '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
         THEN try_cast(s_ts AS TIMESTAMPTZ) END AS event_ts,
    CASE WHEN t_val = 'VARCHAR' THEN
           CASE WHEN regexp_full_match(s_val, '(?i)\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)\s*')
                THEN try_cast(trim(s_val) AS DOUBLE) END
         WHEN t_val IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(j_val AS DOUBLE) END AS num
  FROM g
), reasons AS (
  SELECT *,
    CASE
      WHEN value IS NULL THEN 'invalid_json'
      WHEN payload IS NULL THEN 'invalid_utf8'
      WHEN doc IS NULL THEN 'invalid_json'
      WHEN j_id IS NULL OR t_id = 'NULL' OR j_id IN ('""', 'false', '[]', '{}')
           OR (t_id IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND try_cast(j_id AS DOUBLE) = 0) THEN 'missing_event_id'
      WHEN j_src IS NULL OR t_src = 'NULL' OR j_src IN ('""', 'false', '[]', '{}')
           OR (t_src IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND try_cast(j_src AS DOUBLE) = 0) THEN 'missing_source'
      WHEN j_ts IS NULL OR t_ts = 'NULL' OR j_ts IN ('""', 'false', '[]', '{}')
           OR (t_ts IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND try_cast(j_ts AS DOUBLE) = 0) THEN 'missing_event_ts'
      WHEN event_ts IS NULL THEN 'invalid_event_ts'
      WHEN t_src = 'VARCHAR' AND s_src IN ('stock', 'social') THEN
        CASE
          WHEN j_key IS NULL OR t_key = 'NULL' OR j_key IN ('""', 'false', '[]', '{}')
               OR (t_key IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND try_cast(j_key AS DOUBLE) = 0)
            THEN 'missing_' || key_field
          WHEN j_val IS NULL OR t_val = 'NULL' THEN 'missing_' || value_field
          WHEN num IS NULL THEN 'invalid_value'
          WHEN s_src = 'stock' AND NOT (num > 0 AND num <= 5000) THEN 'price_out_of_range'
          WHEN s_src = 'social' AND NOT (num >= 0 AND num <= 100000) THEN 'mentions_out_of_range'
        END
      ELSE 'unknown_source'
    END AS reason
  FROM h
), silver AS (
  SELECT DISTINCT ON (event_id) json_extract_string(doc, '$.event_id') AS event_id, s_src AS source, event_ts,
         s_key AS key, num AS value, "timestamp" AS ingest_ts,
         json_extract(doc, '$.injected_anomaly') AS j_injected,
         json_extract_string(doc, '$.injected_anomaly_type') AS injected_anomaly_type
  FROM reasons WHERE reason IS NULL
  ORDER BY event_id, "timestamp", "partition", "offset"
)
