"""Accounts of the raw topic: where every message went, what the payloads hold, and which rejects can be mended."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefn import floor_ts
from . import ingest as I

#: Offsets numbered together when gaps are looked for; a busy partition is spread over as many tasks as it has such runs.
OFFSET_RUN = 100_000


def _missing_offsets(messages: DataFrame) -> DataFrame:
    """Adds how many offsets are absent between a message and the one before it in its partition."""
    place = ["topic", "partition", "_run"]
    runs = messages.withColumn("_run", F.expr(f"offset div {OFFSET_RUN}"))
    last = runs.groupBy(*place).agg(F.max("offset").alias("_last"))
    last = last.select(*place, F.lag("_last").over(Window.partitionBy("topic", "partition").orderBy("_run")).alias("_before"))
    previous = F.coalesce(F.lag("offset").over(Window.partitionBy(*place).orderBy("offset")), F.col("_before"))
    gap = F.coalesce(F.col("offset") - previous - 1, F.lit(0))
    return runs.join(last, place).withColumn("missing", gap).drop("_run", "_before")


def ingest_audit(messages: DataFrame) -> DataFrame:
    """What became of the messages of each partition and hour of arrival.

    Each is stored, a duplicate of an event stored before, or rejected. Offsets that never arrived and rows landed more
    than once are counted beside them.
    """
    parsed = I.parse_messages(messages).select(*I.POSITION_COLUMNS, "timestamp", "reason", "sv_event_id")
    rows = parsed.groupBy(*I.POSITION_COLUMNS).agg(
        F.count("*").alias("copies"), F.min("timestamp").alias("timestamp"), F.first("reason").alias("reason"), F.first("sv_event_id").alias("event_id"))
    hour = ["topic", "partition", "arrival_hour"]
    rows = rows.withColumn("arrival_hour", floor_ts(F.col("timestamp"), 3600))
    counts = _missing_offsets(rows).groupBy(*hour).agg(
        F.count("*").alias("messages"), F.sum(F.col("copies") - 1).alias("landed_copies"),
        F.count("reason").alias("rejected"), F.sum("missing").alias("missing_offsets"))
    first = F.min(F.struct("timestamp", "partition", "offset", "topic", "arrival_hour")).alias("first")
    stored = rows.where("reason is null").groupBy("event_id").agg(first).groupBy(*[F.col(f"first.{c}").alias(c) for c in hour]).agg(F.count("*").alias("stored"))
    out = counts.join(stored, hour, "left").withColumn("stored", F.coalesce("stored", F.lit(0)))
    return out.select(*hour, "messages", "landed_copies", "stored", (F.col("messages") - F.col("stored") - F.col("rejected")).alias("duplicates"), "rejected", "missing_offsets")


def payload_profile(messages: DataFrame) -> DataFrame:
    """Every top-level field of the payloads per source: how often it is there, with which JSON types, and since when.

    Sources are as sent; payloads without a text in ``source`` count under an empty one.
    """
    objects = I.payload_objects(messages.dropDuplicates(list(I.POSITION_COLUMNS)).select("key", "value", "topic", "partition", "offset", "timestamp"))
    source = F.expr("CASE WHEN schema_of_variant(try_variant_get(v, '$.source', 'variant')) = 'STRING' THEN try_variant_get(v, '$.source', 'string') ELSE '' END")
    # The entry without a name stands for the message itself, so its messages are counted in the same pass.
    fields = F.expr("""concat(array(named_struct('field', cast(null as string), 'kind', cast(null as string))),
        transform(map_entries(cast(v as map<string, variant>)), e -> named_struct('field', e.key, 'kind', coalesce(schema_of_variant(e.value), 'VOID'))))""")
    rows = objects.where("v is not null").select("timestamp", source.alias("source"), F.inline(fields))

    known = F.col("kind")
    counts = rows.groupBy("source", "field").agg(
        F.count("*").alias("present"), F.count_if(known == "VOID").alias("nulls"), F.count_if(known == "STRING").alias("texts"),
        F.count_if(known.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)")).alias("numbers"), F.count_if(known == "BOOLEAN").alias("booleans"),
        F.count_if(known.startswith("OBJECT")).alias("objects"), F.count_if(known.startswith("ARRAY")).alias("arrays"),
        F.min("timestamp").alias("first_seen_ts"), F.max("timestamp").alias("last_seen_ts"))
    messages_of = F.max(F.when(F.col("field").isNull(), F.col("present"))).over(Window.partitionBy("source"))
    return counts.withColumn("share", F.col("present") / messages_of).where("field is not null").select(
        "source", "field", "present", "share", "nulls", "texts", "numbers", "booleans", "objects", "arrays", "first_seen_ts", "last_seen_ts")


def dead_letter_recovery(messages: DataFrame) -> DataFrame:
    """Silver rows of rejected messages that pass once the writing of their source and time is put right.

    Spaces around the source and capitals in it are mended, and so are times written ``yyyy/mm/dd hh:mm:ss`` or as whole
    seconds since 1970. ``repaired`` names the changed fields. Events that silver holds already are left out.
    """
    parsed = I.parse_messages(messages)
    stored = I.valid_rows(parsed).select(F.col("sv_event_id").alias("event_id"))
    rejected = I.rejected_rows(parsed).where(~F.col("reason").isin("invalid_utf8", "invalid_json")).dropDuplicates(list(I.POSITION_COLUMNS))
    objects = I.payload_objects(rejected.select(F.col("key_bytes").alias("key"), "value", "topic", "partition", "offset", "timestamp"))
    is_text = "schema_of_variant(try_variant_get(v, '$.{0}', 'variant')) = 'STRING'"
    text = "try_variant_get(v, '$.{0}', 'string')"
    slashed = f"{text.format('event_ts')} rlike '^[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$'"
    seconds = "to_json(try_variant_get(v, '$.event_ts', 'variant'))"
    mended = objects.selectExpr(
        "*", f"CASE WHEN {is_text.format('source')} THEN translate(trim({text.format('source')}), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS new_source",
        f"""CASE WHEN {is_text.format('event_ts')} AND {slashed} THEN concat(replace(replace({text.format('event_ts')}, '/', '-'), ' ', 'T'), 'Z')
            WHEN {seconds} rlike '^[1-9][0-9]{{0,9}}$'
            THEN concat(date_from_unix_date(int(bigint({seconds}) div 86400)), 'T', lpad(bigint({seconds}) % 86400 div 3600, 2, '0'), ':',
                        lpad(bigint({seconds}) % 3600 div 60, 2, '0'), ':', lpad(bigint({seconds}) % 60, 2, '0'), 'Z') END AS new_event_ts""")
    changed = F.expr(f"""filter(array(if(new_event_ts is not null, 'event_ts', null), if(new_source <> {text.format('source')}, 'source', null)), x -> x is not null)""")
    payload = F.expr("""to_json(transform_values(cast(v as map<string, variant>), (name, x) ->
        CASE WHEN name = 'source' AND new_source is not null THEN cast(new_source as variant)
             WHEN name = 'event_ts' AND new_event_ts is not null THEN cast(new_event_ts as variant) ELSE x END))""")
    again = mended.withColumn("repaired", changed).where("size(repaired) > 0").withColumn("value", F.encode(payload, "UTF-8"))
    fixed = I.silver_from_parsed(I.parse_messages(again.select("key", "value", "topic", "partition", "offset", "timestamp", "repaired"), keep=("repaired",)), (*I.SILVER_COLUMNS, "repaired"))
    return fixed.join(stored, "event_id", "left_anti").select(*I.SILVER_COLUMNS, "repaired")
