-- unchecked: error_message, created_ts
-- layout: kafka_topic, kafka_partition, kafka_offset, event_id, source, event_ts, error_type, error_message:VARCHAR, payload_json, created_ts:TIMESTAMP
-- @include _validated_messages
SELECT topic AS kafka_topic, "partition" AS kafka_partition, "offset" AS kafka_offset,
       CASE WHEN t_id = 'VARCHAR' AND j_id <> '""' THEN json_extract_string(doc, '$.event_id') END AS event_id,
       CASE WHEN t_src = 'VARCHAR' AND j_src <> '""' THEN s_src END AS source,
       event_ts, reason AS error_type, payload AS payload_json
FROM reasons WHERE reason IS NOT NULL
