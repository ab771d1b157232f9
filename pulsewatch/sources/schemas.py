"""Declared schemas of the messages and of every stored table."""

from pyspark.sql import types as T

# The message topic as the Kafka source delivers it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

BRONZE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("payload_json", T.StringType()),
])

SILVER_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("attributes_json", T.StringType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

DLQ_SCHEMA = T.StructType([
    T.StructField("kafka_topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("error_type", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("payload_json", T.StringType()),
    T.StructField("created_ts", T.TimestampType()),
])

# Dead letters as stored, with the time their message arrived.
STORED_DLQ_SCHEMA = T.StructType([*DLQ_SCHEMA.fields, T.StructField("message_ts", T.TimestampType())])

ALERT_SCHEMA = T.StructType([
    T.StructField("alert_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("actual_value", T.DoubleType()),
    T.StructField("expected_value", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("anomaly_type", T.StringType()),
    T.StructField("details_json", T.StringType()),
    T.StructField("created_ts", T.TimestampType()),
    T.StructField("method", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("severity_score", T.DoubleType()),
])

DQ_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("total_rows", T.LongType()),
    T.StructField("failed_rows", T.LongType()),
    T.StructField("details_json", T.StringType()),
    T.StructField("created_ts", T.TimestampType()),
])

EVALUATION_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("throughput_events", T.LongType()),
    T.StructField("eps", T.DoubleType()),
    T.StructField("latency_p50_seconds", T.DoubleType()),
    T.StructField("latency_p95_seconds", T.DoubleType()),
    T.StructField("tp", T.LongType()),
    T.StructField("fp", T.LongType()),
    T.StructField("fn", T.LongType()),
    T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()),
    T.StructField("f1", T.DoubleType()),
    T.StructField("created_ts", T.TimestampType()),
    T.StructField("details_json", T.StringType()),
    T.StructField("method", T.StringType()),
])

METRIC_SCHEMA = T.StructType([
    T.StructField("metric_ts", T.TimestampType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("metric_value", T.DoubleType()),
    T.StructField("labels_json", T.StringType()),
])

GOLD_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("avg_value", T.DoubleType()),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
    T.StructField("last_updated_ts", T.TimestampType()),
])

BATCH_AGGREGATE_SCHEMA = T.StructType([*GOLD_SCHEMA.fields[:-1], T.StructField("computed_ts", T.TimestampType())])

# Tables that earlier passes stored, by their name in a data folder.
HISTORY_SCHEMAS = {
    "alert_history": ALERT_SCHEMA,
    "dq_history": DQ_SCHEMA,
    "evaluation_history": EVALUATION_SCHEMA,
    "metric_history": METRIC_SCHEMA,
    "gold_aggregates": GOLD_SCHEMA,
    "batch_aggregates": BATCH_AGGREGATE_SCHEMA,
}
