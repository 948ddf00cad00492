"""Streaming jobs that replay a data directory through the flows in arrival order.

Each flow is stopped after every input batch and resumed from its checkpoint for the next, and the
job returns the output table. `sensorloom.service.LiveService` runs flows continuously.
Flows that evict old state have an upstream filter, which routes rows that are too late for them to
the late_readings table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.operators.counters import records_per_second
from sensorloom.operators.display import round_readings
from sensorloom.operators.messages import is_encodable
from sensorloom.plans import sql
from sensorloom.schemas import ROSTER, STATS
from sensorloom.sources.inputs import (
    get_input_dataset,
    read_input,
    read_readings,
    read_registry,
)
from sensorloom.sources.tables import AppendTable, SnapshotTable, get_job_dataset, save
from sensorloom.streaming import outputs
from sensorloom.streaming.flows import Flow
from sensorloom.streaming.intake import DedupPrefilter
from sensorloom.streaming.replay import Replay, replay_feeds, replay_messages
from sensorloom.streaming.shared_log import LogConsumers, build_merged_log
from sensorloom.streaming.watermarks import LateRowFilter


def stream_consolidate_sensors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union the four sensor streams into all_sensors, which downstream streams can read."""
    out = get_job_dataset(spark, out_dir)
    replay = replay_feeds(spark, data_dir, out)
    return replay.run(Flow.to_files(replay.readings(), out / "all_sensors", ["sensor"]))


def stream_rounded_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append linear acceleration, formatted for display, to linear_acceleration_rounded."""
    out = get_job_dataset(spark, out_dir)
    replay = replay_feeds(spark, data_dir, out, ["linear_acceleration"])
    flow = Flow.to_files(
        round_readings(replay.readings()), out / "linear_acceleration_rounded"
    )
    return replay.run(flow).drop("arrival_ms")


def stream_session_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append a row to stats for every keyed record, persisting counters across restarts."""
    out = get_job_dataset(spark, out_dir)
    replay = replay_feeds(spark, data_dir, out, with_values=False)
    flow = outputs.stats(
        replay.readings(), AppendTable(out / "stats", STATS), out / "counters"
    )
    return replay.run(flow).drop("arrival_ms")


def stream_resume_session_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append to stats, resuming the counters from the saved state of a stopped service.

    The counters match those of `resume_session_stats`. A saved timestamp that is ahead of the feeds
    makes elapsed time and rate negative until the user's next inactivity gap.
    """
    out = get_job_dataset(spark, out_dir)
    replay = replay_feeds(spark, data_dir, out, with_values=False)
    changelog = read_input(spark, data_dir, "state_changelog")
    table = AppendTable(out / "stats", STATS)
    flow = outputs.stats(replay.readings(), table, out / "counters", changelog)
    return replay.run(flow).drop("arrival_ms")


MIGRATED_STATS_SQL = f"""
WITH {sql.SAVED_STATES}, {sql.READINGS}, {sql.counters(start="starts")}
SELECT sensor, seq, user_id, {sql.PUBLISHED_FIELDS} FROM counters"""


def stream_latest_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest row per user in the latest_stats table, for dashboards to query."""
    out = get_job_dataset(spark, out_dir)
    replay = replay_feeds(spark, data_dir, out, with_values=False)
    return replay.run(
        outputs.latest_stats(replay.readings(), out / "latest_stats")
    ).select(
        "user_id",
        "record_count",
        "elapsed_cs",
        records_per_second().alias("rate"),
        F.col("prev_ms").alias("arrival_ms"),
        "time_ms",
        "session_id",
    )


CURRENT_COUNTERS_SQL = f"""
WITH {sql.COUNTERS}
SELECT user_id, record_count, elapsed_cs, 100 * record_count / nullif(elapsed_cs, 0) AS rate,
    arrival_ms, time_ms, session_id
FROM counters
QUALIFY lead(seq) OVER (PARTITION BY user_id ORDER BY arrival_ms, sensor, seq) IS NULL"""


def stream_first_seen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each user to the first_seen table once, as soon as they first appear."""
    out = get_job_dataset(spark, out_dir)
    replay = replay_feeds(spark, data_dir, out, with_values=False)
    return replay.run(outputs.first_seen(replay.readings(), out / "first_seen"))


FIRST_SEEN_SQL = f"""
WITH {sql.FIRST_ROWS}
SELECT user_id, arrival_ms AS first_ms, sensor AS first_sensor, seq AS first_seq FROM first_rows"""


def stream_user_roster(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append a full roster snapshot to user_ids per new user, even if a batch has several."""
    out = get_job_dataset(spark, out_dir)
    replay = replay_feeds(spark, data_dir, out, with_values=False)
    table = AppendTable(out / "user_ids", ROSTER)
    return replay.run(outputs.user_ids(replay.readings(), table, out / "members"))


def stream_resume_user_roster(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resume from a stopped service's roster, appending to user_ids only for new users.

    Every snapshot also includes the users in the last saved roster.
    """
    out = get_job_dataset(spark, out_dir)
    replay = replay_feeds(spark, data_dir, out, with_values=False)
    changelog = read_input(spark, data_dir, "roster_changelog")
    table = AppendTable(out / "user_ids", ROSTER)
    return replay.run(
        outputs.user_ids(replay.readings(), table, out / "members", changelog)
    )


MIGRATED_ROSTER_SQL = f"""
WITH {sql.FIRST_ROWS}, {sql.SAVED_USERS}, snapshots AS (
    SELECT arrival_ms AS time_ms, list_sort(list_concat((SELECT list(user_id) FROM known),
        list(user_id) OVER (ORDER BY arrival_ms, sensor, seq))) AS ids
    FROM first_rows ANTI JOIN known USING (user_id)
)
SELECT len(ids) AS roster_size, 0::BIGINT AS roster_key, time_ms, ids FROM snapshots"""


def stream_closed_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append a burst to closed_bursts once its user has been inactive for five seconds.

    The watermark advances with the records of all users, so the last bursts of a replay stay open.
    """
    out = get_job_dataset(spark, out_dir)
    replay = replay_feeds(spark, data_dir, out)
    late_filter = LateRowFilter(replay.readings(), out)
    return replay.run(
        outputs.closed_bursts(late_filter.on_time, out / "closed_bursts"),
        late_filter.flow,
    )


CLOSED_BURSTS_SQL = f"""
WITH {sql.BURSTS}
SELECT user_id, start_ms, end_ms, n_records, session_id FROM bursts
WHERE end_ms + 5000 <= (SELECT max(arrival_ms) FROM records)"""


def stream_feed_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain feed_rates: record and user counts per feed in 60 s windows sliding every 10 s."""
    out = get_job_dataset(spark, out_dir)
    replay = replay_feeds(spark, data_dir, out)
    late_filter = LateRowFilter(replay.readings(), out)
    return replay.run(
        outputs.feed_rates(late_filter.on_time, out / "feed_rates"), late_filter.flow
    )


FEED_RATES_SQL = f"""
WITH {sql.READINGS}, members AS (
    SELECT *, {sql.floor_to("arrival_ms", 10000)} - unnest(range(0, 60000, 10000)) AS window_ms
    FROM readings
)
SELECT sensor, window_ms, count(*) AS n_records, count(DISTINCT user_id) AS n_users,
    count(*) / 60 AS per_second
FROM members GROUP BY sensor, window_ms"""


def stream_dedupe_resends(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append records to clean_readings, dropping duplicates within ten minutes of the last copy."""
    out = get_job_dataset(spark, out_dir)
    replay = replay_feeds(spark, data_dir, out)
    prefilter = DedupPrefilter(replay.readings(), out)
    return replay.run(
        outputs.clean_readings(prefilter.on_time, out / "clean_readings"),
        prefilter.flow,
    )


DEDUPLICATED_READINGS_SQL = f"""
WITH {sql.READINGS}
SELECT * FROM records
WINDOW copies AS (PARTITION BY sensor, user_id, session_id, time_ms ORDER BY arrival_ms, seq)
QUALIFY coalesce(arrival_ms - lag(arrival_ms) OVER copies > 600000, true)"""


def stream_motion_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain motion_windows: linear acceleration per user in ten-second tumbling windows.

    Rows whose event time is over a minute from their arrival time go to mistimed_readings instead.
    """
    out = get_job_dataset(spark, out_dir)
    replay = replay_feeds(spark, data_dir, out, ["linear_acceleration"])
    readings = replay.readings()
    late_filter = LateRowFilter(readings, out)
    return replay.run(
        outputs.motion_windows(late_filter.on_time, out / "motion_windows"),
        late_filter.flow,
        mistimed=outputs.mistimed_readings(readings, out / "mistimed_readings"),
    )


MOTION_WINDOWS_SQL = f"""
WITH {sql.VECTORS}
SELECT user_id, {sql.floor_to("time_ms", 10000)} AS window_ms, count(*) AS n_records,
    avg(magnitude) AS mean_magnitude, max(magnitude) AS max_magnitude
FROM vectors
WHERE sensor = 'linear_acceleration' AND time_ms BETWEEN arrival_ms - 60000 AND arrival_ms + 60000
GROUP BY ALL"""


def stream_motion_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join accelerometer and gyroscope records sampled within 50 ms and append to motion_pairs.

    A record stays in the join state for 30 seconds of arrival time and is then evicted.
    """
    out = get_job_dataset(spark, out_dir)
    sensors = ["accelerometer", "gyroscope"]
    replay = replay_feeds(spark, data_dir, out, sensors)
    late_filter = LateRowFilter(replay.readings(), out, per_feed=True)
    streams = (
        late_filter.on_time.filter(F.col("sensor") == sensor) for sensor in sensors
    )
    return replay.run(
        outputs.motion_pairs(*streams, out / "motion_pairs"), late_filter.flow
    )


MOTION_PAIRS_SQL = f"""
WITH {sql.READINGS}
SELECT a.seq AS accel_seq, g.seq AS gyro_seq, user_id, a.time_ms, g.time_ms - a.time_ms AS delta_ms,
    a.vals AS accel_vals, g.vals AS gyro_vals
FROM records a JOIN records g USING (user_id, session_id)
WHERE a.sensor = 'accelerometer' AND g.sensor = 'gyroscope'
    AND g.time_ms BETWEEN a.time_ms - 50 AND a.time_ms + 50
    AND abs(a.arrival_ms - g.arrival_ms) <= 30000"""


def stream_ingest_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each broker message once: decoded to readings, or to dead_letters if malformed."""
    out = get_job_dataset(spark, out_dir)
    replay = replay_messages(spark, data_dir, out)
    registry = get_input_dataset(data_dir, "schema_versions")
    return replay.run(
        outputs.build_decoded_readings_flow(replay.stream("messages"), registry, out)
    )


def stream_messages_to_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the counters directly from broker messages, appending every update to stats.

    Counters are keyed by the decoded user id, so they span topics and key schema versions.
    Malformed messages go to dead_letters and are not counted.
    """
    out = get_job_dataset(spark, out_dir)
    replay = replay_messages(spark, data_dir, out)
    registry = get_input_dataset(data_dir, "schema_versions")
    return replay.run(
        outputs.build_message_stats_flow(replay.stream("messages"), registry, out)
    )


def stream_shared_topic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive stats and user_ids from the encoded all-sensors log, other producers included.

    The feeds are encoded into the table all_sensors_log, which the dump joins unchanged, and which
    is decoded once into decoded_log. Readings that the schema cannot hold go to quarantine, and
    damaged messages to dead_letters. Returns what each keyed message did to the counters and the
    roster.
    """
    out = get_job_dataset(spark, out_dir)
    registry = read_registry(spark, data_dir)
    readings = read_readings(spark, data_dir)
    encodable = is_encodable()
    log = build_merged_log(
        readings.filter(encodable),
        read_input(spark, data_dir, "sensor_messages"),
        registry,
    )
    table = SnapshotTable(out / "all_sensors_log", log.schema)
    if table.version(spark) is None:
        save(readings.filter(~encodable), out / "quarantine")
        table.replace(log)

    replay = Replay(
        {"log": table.read(spark)}, F.unix_millis("arrived_at"), out / "replay"
    )
    consumers = LogConsumers(replay.stream("log"), registry, out)
    for _ in replay.deliveries():
        consumers.catch_up(out / "checkpoints")
    return consumers.effects()
