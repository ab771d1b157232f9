-- unchecked: run_id, details_json, created_ts
-- layout: run_id:VARCHAR, window_start, window_end, source, check_name, status, total_rows, failed_rows, details_json:VARCHAR, created_ts:TIMESTAMP
-- @include _validated_messages
, dq_rows AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, "timestamp") AS window_start, s_src AS source,
         CASE WHEN t_id = 'VARCHAR' AND j_id <> '""' THEN json_extract_string(doc, '$.event_id') END AS event_id,
         event_ts, "timestamp" AS ingest_ts,
         CASE WHEN t_key = 'VARCHAR' THEN s_key END AS key,
         CASE WHEN t_val = 'VARCHAR' THEN
                CASE WHEN regexp_full_match(s_val, '(?i)\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan)\s*')
                     THEN try_cast(trim(s_val) AS DOUBLE) END
              WHEN t_val IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(j_val AS DOUBLE) END AS value
  FROM reasons
  WHERE t_src = 'VARCHAR' AND s_src IN ('stock', 'social')
    AND "timestamp" >= TIMESTAMPTZ '2024-05-06 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2024-05-08 00:00:00+00'
), dq_grid AS (
  SELECT w AS window_start, w + INTERVAL 5 MINUTE AS window_end, s AS source
  FROM unnest(generate_series(TIMESTAMPTZ '2024-05-06 00:00:00+00', TIMESTAMPTZ '2024-05-07 23:55:00+00',
                              INTERVAL 5 MINUTE)) AS t(w), unnest(['stock', 'social']) AS u(s)
)
-- @include _dq_checks
