"""Jobs that decode broker dumps and publish encoded messages.

A publishing job writes msg_key and msg_value to an outbox table, from which a producer sends them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.operators import messages, saved_state
from sensorloom.operators.display import round_readings
from sensorloom.operators.messages import DECODED_COLUMNS, MESSAGE_COLUMNS
from sensorloom.operators.roster import get_membership_changes
from sensorloom.plans import sql
from sensorloom.schemas import INGESTED, LOG_POSITION
from sensorloom.sources.inputs import read_input, read_readings, read_registry
from sensorloom.sources.tables import get_job_dataset, save


def ingest_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode a broker dump into the messages table and return the status of every message.

    Messages are deduplicated by offset, and each is decoded once. The outcome=typed partition holds
    readings and tombstones, and outcome=quarantine holds malformed messages with their raw bytes.
    The second partition column, `feed`, is a copy of the topic, because a partition path cannot
    distinguish an empty topic from a null one.
    """
    dump = read_input(spark, data_dir, "sensor_messages")
    registry = read_registry(spark, data_dir)
    decoded = messages.decode(messages.deduplicate_by_offset(dump), registry)
    is_valid = messages.is_valid_message()
    raw_columns = {name: F.when(~is_valid, F.col(name)) for name in MESSAGE_COLUMNS}
    partition_columns = {
        "outcome": F.when(is_valid, "typed").otherwise("quarantine"),
        "feed": F.col("topic"),
    }
    ingested = decoded.withColumns(raw_columns | partition_columns).select(
        INGESTED.names
    )
    stored = save(
        ingested, get_job_dataset(spark, out_dir) / "messages", list(partition_columns)
    )
    return stored.select(*LOG_POSITION, "status", *DECODED_COLUMNS)


def damaged_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize decode errors per day and feed, with one example message for each error type.

    A wrong schema id indicates a stale registry export; other errors indicate a producer problem.
    """
    dump = read_input(spark, data_dir, "sensor_messages")
    return messages.summarize_decode_errors(dump, read_registry(spark, data_dir))


def decode_user_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the users in a dump from the message keys alone, without reading payloads."""
    dump = read_input(spark, data_dir, "sensor_messages")
    return messages.count_messages_by_key(dump, read_registry(spark, data_dir))


def schema_version_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by schema version, day and feed, to see when a version can be retired."""
    dump = read_input(spark, data_dir, "sensor_messages")
    return messages.summarize_schema_usage(
        dump, read_input(spark, data_dir, "schema_versions")
    )


VERSION_USAGE_SQL = """
WITH headers AS (
    SELECT *, make_timestamp(epoch_us(arrived_at))::DATE AS day,
        CASE WHEN octet_length(msg_value) >= 5 AND hex(msg_value) LIKE '00%'
            THEN ('0x' || hex(msg_value)[3:10])::BIGINT ELSE -1 END AS schema_id
    FROM (SELECT DISTINCT * FROM sensor_messages) WHERE msg_value IS NOT NULL
)
SELECT day, topic, schema_id, subject, version_no, count(*) AS n_messages,
    sum(octet_length(msg_value))::BIGINT AS n_bytes, count(DISTINCT msg_key) AS n_keys
FROM headers LEFT JOIN schema_versions USING (schema_id) GROUP BY ALL"""


def log_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List a dump's missing offset ranges and the surrounding timestamps, for refetching."""
    return messages.find_offset_gaps(read_input(spark, data_dir, "sensor_messages"))


OFFSET_GAPS_SQL = f"""
WITH present AS (
    SELECT DISTINCT topic, shard, log_offset,
        {sql.floor_to("epoch_us(arrived_at)", 1000)} // 1000 AS at_ms
    FROM sensor_messages
)
SELECT topic, shard, lag(log_offset) OVER w + 1 AS first_missing, log_offset - 1 AS last_missing,
    log_offset - lag(log_offset) OVER w - 1 AS n_missing,
    lag(at_ms) OVER w AS before_ms, at_ms AS after_ms
FROM present WINDOW w AS (PARTITION BY topic, shard ORDER BY log_offset) QUALIFY n_missing > 0"""


def publish_sensor_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode the readings of all feeds for the all-sensors topic.

    Records with null values, which the schema does not allow, go to the quarantine table.
    """
    out = get_job_dataset(spark, out_dir)
    readings = read_readings(spark, data_dir)
    encodable = messages.is_encodable()
    encoded = messages.encode_readings(
        readings.filter(encodable), read_registry(spark, data_dir)
    )
    save(readings.filter(~encodable), out / "quarantine")
    return save(
        encoded.select("sensor", "seq", *MESSAGE_COLUMNS),
        out / "outbox" / "all-sensors",
    )


def publish_rounded_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode linear acceleration, formatted for display, for the rounded-readings topic.

    Records with null values, which the schema does not allow, go to the quarantine table.
    """
    out = get_job_dataset(spark, out_dir)
    readings = read_readings(spark, data_dir, ["linear_acceleration"])
    rounded = round_readings(readings.filter(messages.is_encodable()))
    encoded = messages.encode_rounded(rounded, read_registry(spark, data_dir))
    save(readings.filter(~messages.is_encodable()), out / "quarantine")
    return save(
        encoded.select("seq", *MESSAGE_COLUMNS), out / "outbox" / "rounded-readings"
    )


def publish_stats_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode every saved counter state in the public record format of the stats topic.

    A deleted state becomes a tombstone, and an invalid one goes to the quarantine table.
    """
    out = get_job_dataset(spark, out_dir)
    changelog = read_input(spark, data_dir, "state_changelog")
    entries = saved_state.unpack_changelog(changelog)
    stats = messages.encode_stats(
        saved_state.to_published_stats(entries), read_registry(spark, data_dir)
    )
    invalid_entries = entries.filter("saved IS NOT NULL AND NOT usable")
    save(invalid_entries.select(changelog.columns), out / "quarantine")
    columns = "entry_id", "count_per_second", *MESSAGE_COLUMNS
    return save(stats.select(*columns), out / "outbox" / "stats")


def publish_roster_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode the saved rosters for the user-ids topic, skipping those with no membership change."""
    changes = get_membership_changes(read_input(spark, data_dir, "roster_changelog"))
    encoded = messages.encode_rosters(changes, read_registry(spark, data_dir))
    outbox = get_job_dataset(spark, out_dir) / "outbox" / "user-ids"
    return save(encoded.select("entry_id", *MESSAGE_COLUMNS), outbox)
