"""Schemas for the job input tables and the service output tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SENSORS = ("accelerometer", "gyroscope", "light", "linear_acceleration")
MOTION_SENSORS = ("accelerometer", "gyroscope", "linear_acceleration")

# Processing order for readings. This is a total order because seq is unique within a feed.
ARRIVAL_ORDER = ("arrival_ms", "sensor", "seq")
# Key columns that identify a user's recording.
SERIES_KEYS = ("user_id", "session_id")
# Key columns that identify a message's position in the broker log.
LOG_POSITION = ("topic", "shard", "log_offset")

_LONG = LongType()
_STRING = StringType()
_BINARY = BinaryType()
_VECTOR = ArrayType(FloatType())
_STRING_ARRAY = ArrayType(_STRING)


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields. Unlike parsing DDL, this needs no SparkSession."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


FEED = build_schema(
    seq=_LONG,
    user_id=_STRING,
    time_ms=_LONG,
    session_id=_STRING,
    vals=_VECTOR,
    arrival_ms=_LONG,
)
READINGS = StructType([StructField("sensor", _STRING), *FEED.fields])
# Readings tagged with their origin: 'feed', 'message' or 'legacy'.
SOURCED_READINGS = StructType([StructField("origin", _STRING), *READINGS.fields])
MESSAGES = build_schema(
    log_offset=_LONG,
    topic=_STRING,
    shard=_LONG,
    arrived_at=TimestampType(),
    msg_key=_BINARY,
    msg_value=_BINARY,
)
DECODED_MESSAGES = StructType(
    [*(MESSAGES[name] for name in LOG_POSITION), *FEED.fields[1:]]
)
DEAD_LETTERS = StructType([*MESSAGES.fields, StructField("status", _STRING)])
# A decoded broker dump. Raw bytes are retained only for malformed messages.
INGESTED = StructType(
    [
        *DEAD_LETTERS.fields,
        *FEED.fields[1:],
        *build_schema(outcome=_STRING, feed=_STRING).fields,
    ]
)

INPUT_SCHEMAS = {
    **dict.fromkeys(SENSORS, FEED),
    "sensor_messages": MESSAGES,
    "schema_versions": build_schema(
        schema_id=_LONG, subject=_STRING, version_no=IntegerType(), schema_json=_STRING
    ),
    "legacy_readings": build_schema(
        seq=_LONG, sensor=_STRING, user_id=_STRING, time_ms=_LONG, vals=_VECTOR
    ),
    "state_changelog": build_schema(
        entry_id=_LONG,
        user_id=_STRING,
        saved=build_schema(
            record_count=_LONG,
            time_sum_sec=_STRING,
            clock=_STRING,
            prev_ms=_LONG,
            session_id=_STRING,
        ),
    ),
    "roster_changelog": build_schema(
        entry_id=_LONG, roster=build_schema(time_ms=_LONG, ids=_STRING_ARRAY)
    ),
    "activity_labels": build_schema(
        label_id=_LONG,
        user_id=_STRING,
        session_id=_STRING,
        start_ms=_LONG,
        end_ms=_LONG,
        activity=_STRING,
        labelled_at=TimestampType(),
    ),
}

# A user's counters after their latest reading, which arrived at prev_ms.
USER_STATE = build_schema(
    user_id=_STRING,
    record_count=_LONG,
    elapsed_cs=_LONG,
    prev_ms=_LONG,
    time_ms=_LONG,
    session_id=_STRING,
)

STATS = build_schema(
    sensor=_STRING,
    seq=_LONG,
    user_id=_STRING,
    record_count=_LONG,
    clock=_STRING,
    time_sum_sec=_STRING,
    count_per_second=_STRING,
    session_id=_STRING,
    arrival_ms=_LONG,
)
ROUNDED = build_schema(
    seq=_LONG,
    user_id=_STRING,
    time_ms=_LONG,
    session_id=_STRING,
    formatted=_STRING_ARRAY,
    arrival_ms=_LONG,
)
FIRST_SEEN = build_schema(
    user_id=_STRING, first_ms=_LONG, first_sensor=_STRING, first_seq=_LONG
)
ROSTER = build_schema(
    roster_size=_LONG, roster_key=_LONG, time_ms=_LONG, ids=_STRING_ARRAY
)
FEED_RATES = build_schema(
    sensor=_STRING,
    window_ms=_LONG,
    n_records=_LONG,
    n_users=_LONG,
    per_second=DoubleType(),
)
ACTIVITIES = build_schema(
    user_id=_STRING,
    session_id=_STRING,
    window_ms=_LONG,
    n_samples=_LONG,
    activity=_STRING,
)

OUTPUT_SCHEMAS = {
    "all_sensors": READINGS,
    "linear_acceleration_rounded": ROUNDED,
    "stats": STATS,
    "user_ids": ROSTER,
}
