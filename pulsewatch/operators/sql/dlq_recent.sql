-- unchecked: error_message
-- layout: rank, message_ts, event_id, source, error_type, error_message:VARCHAR, kafka_topic, kafka_partition, kafka_offset
-- @include _validated_messages
, d AS (
  SELECT "timestamp" AS message_ts,
         CASE WHEN t_id = 'VARCHAR' AND j_id <> '""' THEN json_extract_string(doc, '$.event_id') END AS event_id,
         CASE WHEN t_src = 'VARCHAR' AND j_src <> '""' THEN s_src END AS source,
         reason AS error_type, topic AS kafka_topic, "partition" AS kafka_partition, "offset" AS kafka_offset
  FROM reasons WHERE reason IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY message_ts DESC, kafka_partition, kafka_offset DESC) AS INTEGER) AS rank,
       message_ts, event_id, source, error_type, kafka_topic, kafka_partition, kafka_offset
FROM d ORDER BY message_ts DESC, kafka_partition, kafka_offset DESC LIMIT 50
