"""Convert between broker messages and typed rows. Decoding and encoding also support streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions import frames
from sensorloom.functions.payloads import decode_reading
from sensorloom.functions.times import utc_day
from sensorloom.operators.feeds import is_valid_avro_array
from sensorloom.operators.ordered import (
    WIDE_RANGE_SLICE_WIDTHS,
    with_preceding_aggregates,
)
from sensorloom.operators.roster import ROSTER_KEY
from sensorloom.schemas import LOG_POSITION, READINGS
from sensorloom.sources import registry as subjects
from sensorloom.sources.registry import Registry

DECODED_COLUMNS = ("user_id", "time_ms", "session_id", "vals", "arrival_ms")
MESSAGE_COLUMNS = ("msg_key", "msg_value")

# Sentinel schema id for values without a valid frame header.
UNFRAMED_SCHEMA_ID = -1

# Number of low bits of seq reserved for the shard. The high bits hold the message offset.
_SHARD_BITS = 16


def deduplicate_by_offset(messages: DataFrame) -> DataFrame:
    """Deduplicate by log position. Duplicates are identical, so payloads are not compared."""
    return messages.dropDuplicates(list(reversed(LOG_POSITION)))


def decode(messages: DataFrame, registry: Registry) -> DataFrame:
    """Add `DECODED_COLUMNS` and a status: 'ok', 'tombstone', 'bad_key' or 'bad_value'.

    Malformed messages never raise an error. Version 1 of the value schema has no session field.
    """
    key = F.col("msg_key")
    value = F.col("msg_value")
    record = F.col("_record")
    schema_id = F.col("_schema_id")
    payload = F.when(
        schema_id.isin(registry.ids(subjects.SENSOR_VALUE)),
        F.substr(value, F.lit(frames.HEADER_BYTES + 1)),
    )
    has_session = ~schema_id.isin(registry.ids(subjects.SENSOR_VALUE, version_no=1))
    session = F.try_validate_utf8(record.session.cast("string"))
    status = (
        F.when(key.isNotNull() & F.col("user_id").isNull(), "bad_key")
        .when(value.isNull(), "tombstone")
        .when(session.isNull(), "bad_value")
        .otherwise("ok")
    )
    is_ok = F.col("status") == "ok"
    return (
        messages.withColumn("_schema_id", frames.extract_schema_id(value))
        .withColumn("_record", decode_reading(payload, has_session))
        .withColumn("user_id", decode_user_id(key, registry))
        .withColumn("status", status)
        .withColumns(
            {
                "time_ms": F.when(is_ok, record.time_ms),
                "session_id": F.when(is_ok, session),
                "vals": F.when(is_ok, record.vals),
                "arrival_ms": F.unix_millis("arrived_at"),
            }
        )
        .drop("_schema_id", "_record")
    )


def is_valid_message() -> Column:
    """Check whether a message decoded successfully as a reading or a tombstone."""
    return F.col("status").isin("ok", "tombstone")


def to_readings(decoded_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert valid messages to the `READINGS` schema, using the topic as the sensor."""
    seq = F.shiftleft("log_offset", _SHARD_BITS).bitwiseXOR(F.col("shard"))
    readings = decoded_df.withColumns({"sensor": F.col("topic"), "seq": seq})
    return readings.select(*READINGS.names, *extra_cols)


def decode_user_id(key: Column, registry: Registry) -> Column:
    """Decode the user id from a message key, or return null if it is not a valid key frame."""
    is_key_frame = frames.extract_schema_id(key).isin(registry.ids(subjects.SENSOR_KEY))
    return F.when(is_key_frame, frames.decode_string_frame(key))


def summarize_decode_errors(messages: DataFrame, registry: Registry) -> DataFrame:
    """Count decode errors per UTC day, topic, status and cause, with the lowest offset of each.

    The cause is 'unframed' if the invalid key or value has no header, 'wrong_schema' if its schema
    id is not registered under the expected subject, and 'malformed' otherwise.
    """
    is_bad_key = F.col("status") == "bad_key"
    schema_id = frames.extract_schema_id(
        F.when(is_bad_key, F.col("msg_key")).otherwise(F.col("msg_value"))
    )
    cause = (
        F.when(schema_id.isNull(), "unframed")
        .when(
            is_bad_key & schema_id.isin(registry.ids(subjects.SENSOR_KEY)), "malformed"
        )
        .when(
            ~is_bad_key & schema_id.isin(registry.ids(subjects.SENSOR_VALUE)),
            "malformed",
        )
        .otherwise("wrong_schema")
    )
    return (
        decode(messages, registry)
        .filter(~is_valid_message())
        .select(
            *LOG_POSITION,
            utc_day("arrival_ms").alias("day"),
            "status",
            cause.alias("cause"),
        )
        .distinct()
        .groupBy("day", "topic", "status", "cause")
        .agg(
            F.count("*").alias("n_messages"),
            F.min(F.struct("log_offset", "shard")).alias("first"),
        )
        .select("*", "first.shard", "first.log_offset")
        .drop("first")
    )


def count_messages_by_key(messages: DataFrame, registry: Registry) -> DataFrame:
    """Count messages per key, decoding each distinct key only once."""
    key = F.col("msg_key")
    return (
        messages.filter(key.isNotNull())
        .groupBy(key)
        .agg(F.count_distinct(*LOG_POSITION).alias("n_messages"))
        .select(
            F.hex(key).alias("key_hex"),
            frames.extract_schema_id(key).alias("schema_id"),
            decode_user_id(key, registry).alias("user_id"),
            "n_messages",
        )
    )


def summarize_schema_usage(
    messages: DataFrame, schema_versions: DataFrame
) -> DataFrame:
    """Count messages, bytes and distinct keys per UTC day, topic and value schema id."""
    value = F.col("msg_value")
    metadata = messages.filter(value.isNotNull()).select(
        *LOG_POSITION,
        "msg_key",
        utc_day(F.unix_millis("arrived_at")).alias("day"),
        F.coalesce(frames.extract_schema_id(value), F.lit(UNFRAMED_SCHEMA_ID)).alias(
            "schema_id"
        ),
        F.octet_length(value).alias("size"),
    )
    group_keys = ["day", "topic", "schema_id"]
    return (
        metadata.distinct()
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("n_messages"),
            F.sum("size").alias("n_bytes"),
            F.count_distinct("msg_key").alias("n_keys"),
        )
        .join(schema_versions, "schema_id", "left")
        .select(*group_keys, "subject", "version_no", "n_messages", "n_bytes", "n_keys")
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between the dumped messages of each topic and shard."""
    offset = F.col("log_offset")
    prev = F.col("before")
    offsets_df = messages.select(
        *LOG_POSITION, F.unix_millis("arrived_at").alias("at_ms")
    ).distinct()
    agg_specs = {"before": (F.max, F.struct("log_offset", "at_ms"))}
    return (
        with_preceding_aggregates(
            offsets_df,
            ["topic", "shard"],
            ["log_offset"],
            agg_specs,
            WIDE_RANGE_SLICE_WIDTHS,
        )
        .filter(offset > prev.log_offset + 1)
        .select(
            "topic",
            "shard",
            (prev.log_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - prev.log_offset - 1).alias("n_missing"),
            prev.at_ms.alias("before_ms"),
            F.col("at_ms").alias("after_ms"),
        )
    )


def is_encodable(array_col: str = "vals") -> Column:
    """Check whether a reading is a tombstone or has a non-null `array_col` with no null elements."""
    return F.col("time_ms").isNull() | is_valid_avro_array(array_col)


def encode_readings(readings: DataFrame, registry: Registry) -> DataFrame:
    """Add msg_key and msg_value to readings, which must satisfy `is_encodable`."""
    fields = [*_encode_time_and_session(), frames.encode_floats(F.col("vals"))]
    return _encode_user_messages(readings, registry, subjects.SENSOR_VALUE, fields)


def encode_rounded(rounded: DataFrame, registry: Registry) -> DataFrame:
    """Add msg_key and msg_value to readings formatted for display."""
    fields = [*_encode_time_and_session(), frames.encode_strings(F.col("formatted"))]
    return _encode_user_messages(rounded, registry, subjects.ROUNDED_VALUE, fields)


def encode_stats(stats: DataFrame, registry: Registry) -> DataFrame:
    """Add msg_key and msg_value to stats records. A row with null counters becomes a tombstone."""
    string_cols = ("clock", "time_sum_sec", "count_per_second", "session_id")
    fields = [frames.encode_long(F.col("record_count"))]
    fields += [frames.encode_string(F.col(name)) for name in string_cols]
    return _encode_user_messages(stats, registry, subjects.STATS_VALUE, fields)


def encode_rosters(rosters: DataFrame, registry: Registry) -> DataFrame:
    """Add msg_key and msg_value to roster records with time_ms and ids columns."""
    key = frames.frame(
        registry.newest(subjects.ROSTER_KEY), frames.encode_long(F.lit(ROSTER_KEY))
    )
    value = frames.frame(
        registry.newest(subjects.ROSTER_VALUE),
        frames.encode_long(F.col("time_ms")),
        frames.encode_strings(F.col("ids")),
    )
    return rosters.withColumns({"msg_key": key, "msg_value": value})


def _encode_time_and_session() -> list[Column]:
    return [
        frames.encode_long(F.col("time_ms")),
        frames.encode_string(F.col("session_id")),
    ]


def _encode_user_messages(
    df: DataFrame, registry: Registry, subject: str, fields: list[Column]
) -> DataFrame:
    key = frames.frame(
        registry.newest(subjects.SENSOR_KEY), frames.encode_string(F.col("user_id"))
    )
    value = frames.frame(registry.newest(subject), *fields)
    return df.withColumns({"msg_key": key, "msg_value": value})
