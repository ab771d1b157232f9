-- @include _validated_messages
, winners AS (
  SELECT topic, "partition", "offset", true AS stored FROM reasons WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY json_extract_string(doc, '$.event_id') ORDER BY "timestamp", "partition", "offset") = 1
), copies AS (SELECT topic, "partition", "offset", count(*) AS n FROM raw_messages GROUP BY ALL),
each AS (
  SELECT r.*, n, stored, "offset" - lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1 AS gap
  FROM reasons r JOIN copies USING (topic, "partition", "offset") LEFT JOIN winners USING (topic, "partition", "offset")
)
SELECT topic, "partition", time_bucket(INTERVAL 1 HOUR, "timestamp") AS arrival_hour, count(*) AS messages, CAST(sum(n - 1) AS BIGINT) AS landed_copies,
       count(stored) AS stored, count(*) FILTER (reason IS NULL AND stored IS NULL) AS duplicates, count(reason) AS rejected,
       CAST(coalesce(sum(gap), 0) AS BIGINT) AS missing_offsets
FROM each GROUP BY 1, 2, 3
