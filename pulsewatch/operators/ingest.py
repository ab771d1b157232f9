"""Landing, validation, deduplication and dead-lettering of raw messages.

One projection parses each message once (UTF-8 check, VARIANT parse, field
lookups) and yields, side by side, the bronze envelope, the first failed
validation rule and the silver row shape.  Everything downstream is a
filter, a projection or one aggregation over that projection:

* bronze keeps every delivered message, collapsing only rows stored twice at
  the same (topic, partition, offset);
* silver keeps, per ``event_id``, the first valid message in arrival order
  ``(timestamp, partition, offset)``, as a ``min_by`` aggregation that Spark
  combines map-side before the shuffle;
* dead letters keep every distinct rejected message with its reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import SOURCES, SourceSpec
from ..functions import json_fields as J

ARRIVAL_ORDER = ("timestamp", "partition", "offset")

SILVER_COLUMNS = ("event_id", "source", "event_ts", "key", "value", "attributes_json", "ingest_ts")
BRONZE_COLUMNS = ("topic", "partition", "offset", "event_id", "source", "event_ts", "ingest_ts", "payload_json")
POSITION_COLUMNS = ("topic", "partition", "offset")


def _field_names(sources: tuple[SourceSpec, ...]) -> list[str]:
    names = ["event_id", "source", "event_ts"]
    for s in sources:
        for n in (s.key_field, s.value_field, *s.attribute_fields):
            if n not in names:
                names.append(n)
    return names


def _attributes_json(spec: SourceSpec) -> str:
    """Attributes object text: each field's JSON as sent, null when absent;
    ``injected_anomaly`` defaults to false when absent."""
    parts = []
    for name in spec.attribute_fields:
        sent = f"fields.{name}"
        parts.append(f"'{name}', " + (f"coalesce({sent}, parse_json('false'))" if name == "injected_anomaly" else sent))
    return f"to_json(named_struct({', '.join(parts)}), map('ignoreNullFields', 'false'))"


def _source_reason(spec: SourceSpec) -> str:
    lower_ok = f"number >= {spec.lower}" if spec.lower_inclusive else f"number > {spec.lower}"
    return (
        f"CASE WHEN no_key THEN '{spec.missing_key_reason}' "
        f"WHEN no_value THEN '{spec.missing_value_reason}' "
        "WHEN number IS NULL THEN 'invalid_value' "
        f"WHEN NOT ({lower_ok} AND number <= {spec.upper}) THEN '{spec.out_of_range_reason}' END"
    )


def payload_objects(messages: DataFrame) -> DataFrame:
    """Messages with ``payload_json``, their payload as text if it is UTF-8, and ``v``, the same parsed, if it is a JSON object."""
    staged = messages.withColumn("payload_json", F.expr("try_validate_utf8(CAST(value AS STRING))"))
    # The parser stops after the first value, so the payload is parsed inside an array that something known follows:
    # text after the object would break the frame or add a second element.
    staged = staged.withColumn(
        "framed", F.expr(f"CASE WHEN payload_json RLIKE {J.sql_literal(J.OBJECT_TEXT_PATTERN)} "
                         "THEN try_variant_get(try_parse_json(concat('{\"p\":[', payload_json, '],\"end\":', octet_length(payload_json), '}')), "
                         "'$', 'struct<p: array<variant>, end: bigint>') END"))
    return staged.withColumn(
        "v", F.expr("CASE WHEN framed.end = octet_length(payload_json) AND size(framed.p) = 1 THEN framed.p[0] END")).drop("framed")


def parse_messages(messages: DataFrame, sources: tuple[SourceSpec, ...] = SOURCES, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse every message once; keep position, envelope, reason and silver fields.

    Output columns: key_bytes, value, topic, partition, offset, timestamp,
    payload_json, env_event_id, env_source, event_ts, reason, and the silver
    candidates sv_event_id, sv_source, sv_key, sv_value, attributes_json,
    plus pre_key / pre_value (key and value as readable before validation)
    and the further columns named in ``keep``.
    """
    def by_source(build) -> str:
        return "CASE " + " ".join(f"WHEN src_text = '{s.name}' THEN {build(s)}" for s in sources) + " END"

    staged = payload_objects(messages.select(
        F.col("key").alias("key_bytes"), "value", "topic", "partition", "offset", "timestamp", *keep))
    # All fields are taken at once, and then only those of the message's own source are read: looking for an absent field
    # costs more than reading one.
    staged = staged.withColumn("fields", F.expr(J.fields("v", _field_names(sources))))
    staged = staged.withColumns({f"{kind}_{n}": F.expr(build(f"fields.{n}")) for n in ("event_id", "source", "event_ts")
                                 for kind, build in (("j", J.json_text), ("s", J.plain_text))})
    staged = staged.withColumns({"src_text": F.expr(f"CASE WHEN {J.is_json_string('j_source')} THEN s_source END"),
                                 "event_ts": F.expr(J.iso_timestamp("j_event_ts", "s_event_ts"))})
    staged = staged.withColumns({"own_key": F.expr(by_source(lambda s: f"fields.{s.key_field}")),
                                 "own_value": F.expr(by_source(lambda s: f"fields.{s.value_field}"))})
    staged = staged.withColumns({f"{kind}_{n}": F.expr(build(f"own_{n}")) for n in ("key", "value")
                                 for kind, build in (("j", J.json_text), ("s", J.plain_text))})
    staged = staged.withColumns({"no_key": F.expr(J.is_falsy("j_key")), "no_value": F.expr(J.is_absent_or_null("j_value")),
                                 "number": F.expr(J.numeric_value("j_value", "s_value"))})

    reason = (
        "CASE WHEN value IS NULL THEN 'invalid_json' "
        "WHEN payload_json IS NULL THEN 'invalid_utf8' "
        "WHEN v IS NULL THEN 'invalid_json' "
        f"WHEN {J.is_falsy('j_event_id')} THEN 'missing_event_id' "
        f"WHEN {J.is_falsy('j_source')} THEN 'missing_source' "
        f"WHEN {J.is_falsy('j_event_ts')} THEN 'missing_event_ts' "
        "WHEN event_ts IS NULL THEN 'invalid_event_ts' "
        + " ".join(f"WHEN src_text = '{s.name}' THEN {_source_reason(s)}" for s in sources) +
        " ELSE 'unknown_source' END"
    )

    return staged.select(
        "key_bytes", "value", "topic", "partition", "offset", "timestamp", "payload_json", *keep,
        # Nondeterministic, so Catalyst keeps filters that refer to it above
        # this projection (see ``valid_rows``).
        F.spark_partition_id().alias("_task"),
        F.expr(J.nonempty_string("j_event_id", "s_event_id")).alias("env_event_id"),
        F.expr("nullif(src_text, '')").alias("env_source"),
        "event_ts",
        F.expr(reason).alias("reason"),
        F.col("s_event_id").alias("sv_event_id"),
        F.col("src_text").alias("sv_source"),
        F.col("s_key").alias("sv_key"),
        F.col("number").alias("sv_value"),
        F.expr(by_source(_attributes_json)).alias("attributes_json"),
        F.expr(f"CASE WHEN {J.is_json_string('j_key')} THEN s_key END").alias("pre_key"),
        F.expr(J.numeric_value("j_value", "s_value", allow_nan=True)).alias("pre_value"),
    )


def kept_above_parse(condition: Column) -> Column:
    """A filter condition that stays above the parse projection.

    Pushed below it, the filter would have the parse inlined into every field
    it refers to and re-parse each payload about a dozen times; referring to
    the nondeterministic task id blocks that pushdown.
    """
    return condition & (F.col("_task") >= 0)


def valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(kept_above_parse(F.col("reason").isNull()))


def rejected_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(kept_above_parse(F.col("reason").isNotNull()))


def for_rejects_only(parsed: DataFrame, *columns: str) -> DataFrame:
    """Parsed messages whose named columns are null in valid rows, where nothing reads them: less to store."""
    return parsed.withColumns({c: F.when(F.col("reason").isNotNull(), F.col(c)) for c in columns})


def bronze_from_parsed(parsed: DataFrame) -> DataFrame:
    """Bronze rows of parsed messages, exact stored copies collapsed."""
    return parsed.select(
        "topic", "partition", "offset",
        F.col("env_event_id").alias("event_id"), F.col("env_source").alias("source"),
        "event_ts", F.col("timestamp").alias("ingest_ts"), "payload_json",
    ).dropDuplicates(list(POSITION_COLUMNS))


def bronze_ingest(messages: DataFrame) -> DataFrame:
    """Every delivered message with its envelope fields, payload text and ingest time."""
    return bronze_from_parsed(parse_messages(messages))


def validate_events(messages: DataFrame) -> DataFrame:
    """``topic, partition, offset, reason``: the first failed rule, NULL when valid."""
    return parse_messages(messages).select(*POSITION_COLUMNS, "reason").dropDuplicates(list(POSITION_COLUMNS))


def silver_from_parsed(parsed: DataFrame, columns: tuple[str, ...] = SILVER_COLUMNS) -> DataFrame:
    """First valid arrival per event id, in arrival order (timestamp, partition, offset).

    Of ``columns`` only those named are shuffled with the ids; further columns that the parse kept can be named too.
    """
    parsed_as = {"source": "sv_source", "key": "sv_key", "value": "sv_value", "ingest_ts": "timestamp"}
    others = [c for c in columns if c != "event_id"]
    row = F.struct(*[F.col(parsed_as.get(c, c)).alias(c) for c in others])
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    first = valid_rows(parsed).groupBy(F.col("sv_event_id").alias("event_id")).agg(F.min_by(row, order).alias("r"))
    return first.select(*["event_id" if c == "event_id" else f"r.{c}" for c in columns])


def silver_ingest(messages: DataFrame, columns: tuple[str, ...] = SILVER_COLUMNS) -> DataFrame:
    """The clean silver table: one row per event id, first valid arrival wins."""
    return silver_from_parsed(parse_messages(messages), columns)


def dead_letters_from_parsed(parsed: DataFrame) -> DataFrame:
    """Every distinct rejected message with its position, reason and payload."""
    rejected = rejected_rows(parsed).dropDuplicates(list(POSITION_COLUMNS))
    return rejected.select(
        F.col("topic").alias("kafka_topic"), F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("env_event_id").alias("event_id"), F.col("env_source").alias("source"), "event_ts",
        F.col("reason").alias("error_type"),
        F.concat(F.lit("rejected by validation rule "), F.col("reason")).alias("error_message"),
        "payload_json",
        F.current_timestamp().alias("created_ts"),
        F.col("timestamp").alias("message_ts"),
        F.col("value").alias("value"),
    )


def route_dead_letters(messages: DataFrame) -> DataFrame:
    """Dead-letter rows in the stored table's shape."""
    return dead_letters_from_parsed(parse_messages(messages)).drop("message_ts", "value")


def dead_letter_messages(dead: DataFrame) -> DataFrame:
    """The republished form of dead letters: no key, the original value bytes."""
    return dead.select(F.lit(None).cast("binary").alias("key"), F.col("value"))


def messages_from_bronze(bronze: DataFrame) -> DataFrame:
    """Bronze rows back as messages: payload text as the value, ingest time as arrival."""
    return bronze.select(
        F.lit(None).cast("binary").alias("key"),
        F.expr("CASE WHEN payload_json IS NOT NULL THEN encode(payload_json, 'UTF-8') END").alias("value"),
        "topic", "partition", "offset", F.col("ingest_ts").alias("timestamp"),
    )


def silver_replay_from_bronze(bronze: DataFrame) -> DataFrame:
    """Silver rebuilt from the stored bronze table instead of the topic."""
    return silver_ingest(messages_from_bronze(bronze))


def inject_anomalies(silver: DataFrame, stock_rate: float = 0.005, social_rate: float = 0.01,
                     spike_factor: float = 1.6, drop_factor: float = 0.6,
                     social_factor: float = 15.0) -> DataFrame:
    """Scale and label a repeatable share of silver values as synthetic anomalies.

    The share is chosen by the md5 of ``event_id``: its first 8 hex digits over
    2^32 is a uniform draw, the 9th picks spike or drop for stock.  Labels
    already on the rows are replaced.
    """
    h = F.md5(F.encode(F.col("event_id"), "UTF-8"))
    u = F.conv(F.substring(h, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
    spike_pick = F.conv(F.substring(h, 9, 1), 16, 10).cast("int") < 8
    stock = F.col("source") == "stock"
    social = F.col("source") == "social"
    chosen = (stock & (u < stock_rate)) | (social & (u < social_rate))
    kind = (F.when(stock & (u < stock_rate), F.when(spike_pick, "spike").otherwise("drop"))
            .when(social & (u < social_rate), F.lit("spike")))
    scaled = (F.when(stock & spike_pick, F.round(F.col("value") * spike_factor, 2))
              .when(stock, F.round(F.col("value") * drop_factor, 2))
              .otherwise(F.col("value") * social_factor))
    return silver.select(
        "event_id", "source", "key", "event_ts",
        F.when(chosen, scaled).otherwise(F.col("value")).alias("value"),
        chosen.alias("injected_anomaly"),
        kind.alias("injected_anomaly_type"),
    )
