-- One row per text element of each alert's explanation array.
WITH a AS (
  SELECT alert_id, json_extract(details_json, '$.explanation') AS arr
  FROM alert_history WHERE json_valid(details_json) AND json_type(details_json, '$.explanation') = 'ARRAY'
), e AS (
  SELECT alert_id, arr, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS position FROM a
)
SELECT alert_id, CAST(position AS INTEGER) AS position, json_extract_string(arr, '$[' || position || ']') AS reason
FROM e WHERE json_type(arr, '$[' || position || ']') = 'VARCHAR'
