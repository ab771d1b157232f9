-- @include _validated_messages
SELECT topic, "partition", "offset",
       CASE WHEN t_id = 'VARCHAR' AND j_id <> '""' THEN json_extract_string(doc, '$.event_id') END AS event_id,
       CASE WHEN t_src = 'VARCHAR' AND j_src <> '""' THEN s_src END AS source,
       event_ts, "timestamp" AS ingest_ts, payload AS payload_json
FROM reasons
