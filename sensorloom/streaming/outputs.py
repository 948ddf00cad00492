"""Flow builders for each streaming output.

Shared by the live service and the replay jobs. Unless noted otherwise, each function takes a
stream with the `READINGS` schema. See `monitoring` for the meaning of `disorder_ms`.
"""

from typing import Protocol

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensorloom.functions.times import HOUR_MS, floor_div
from sensorloom.operators.counters import BURST_GAP_MS, with_published_fields
from sensorloom.operators.roster import get_latest_entry, explode_user_ids
from sensorloom.operators.saved_state import get_latest_states, to_initial_states
from sensorloom.schemas import DECODED_MESSAGES, FEED_RATES, LOG_POSITION, USER_STATE
from sensorloom.session import cached, checkpoint_frame
from sensorloom.sources.datasets import Dataset
from sensorloom.sources.tables import AppendTable, KeyedTable
from sensorloom.streaming import intake, monitoring, motion
from sensorloom.streaming.activity import LiveActivities
from sensorloom.streaming.counters import LiveCounters
from sensorloom.streaming.flows import Flow
from sensorloom.streaming.intake import MessageIngestor, MessageTables
from sensorloom.streaming.roster import LiveRoster, new_users


class Sink(Protocol):
    """An append-only destination for micro-batches: an `AppendTable` or a `TopicSink`."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append the rows of a micro-batch."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all rows appended so far."""


def stats(
    readings: DataFrame,
    sink: Sink,
    state: Dataset,
    changelog: DataFrame | None = None,
    gap_ms: int = BURST_GAP_MS,
    zone: str = "UTC",
) -> Flow:
    """Build a flow that emits one `STATS` record per keyed record.

    Per-user counters are stored in `state`. Given the state `changelog` of a stopped service, they
    resume from its latest valid entries.
    """

    def emit(stats_df: DataFrame, batch_id: int) -> None:
        sink.append(with_published_fields(stats_df, zone), batch_id)

    counters = LiveCounters(state, emit, gap_ms, saved=_restore_counters(changelog))
    return Flow.to_handler(readings.drop("vals"), counters, sink.read)


def latest_stats(
    readings: DataFrame,
    target: Dataset,
    changelog: DataFrame | None = None,
    gap_ms: int = BURST_GAP_MS,
) -> Flow:
    """Build a flow that upserts each user's current `USER_STATE` into a `KeyedTable`.

    See `stats` for `changelog`.
    """
    counters = LiveCounters(target, gap_ms=gap_ms, saved=_restore_counters(changelog))
    return Flow.to_handler(readings.drop("vals"), counters, counters.states.read)


def user_ids(
    readings: DataFrame, sink: Sink, state: Dataset, changelog: DataFrame | None = None
) -> Flow:
    """Build a flow that emits one `ROSTER` record per new user, storing known users in `state`.

    Given the roster `changelog` of a stopped service, users in its latest entry count as known.
    """
    initial_users = (
        None
        if changelog is None
        else checkpoint_frame(explode_user_ids(get_latest_entry(changelog)))
    )
    roster = LiveRoster(state, sink.append, initial_users)
    return Flow.to_handler(new_users(readings), roster, sink.read, "update")


def first_seen(readings: DataFrame, target: Dataset) -> Flow:
    """Build a flow that writes each user's `FIRST_SEEN` row to an `AppendTable`."""
    return _build_append_flow(new_users(readings), target)


def clean_readings(readings: DataFrame, target: Dataset, disorder_ms: int = 0) -> Flow:
    """Build a flow that writes keyed records to an `AppendTable`, dropping recent duplicates."""
    return _build_append_flow(
        intake.deduplicate_within_horizon(readings, disorder_ms=disorder_ms), target
    )


def closed_bursts(
    readings: DataFrame,
    target: Dataset,
    gap_ms: int = BURST_GAP_MS,
    disorder_ms: int = 0,
) -> Flow:
    """Build a flow that writes one row per closed burst to a file sink."""
    return Flow.to_files(
        monitoring.closed_bursts(readings, gap_ms, disorder_ms), target
    )


def feed_rates(readings: DataFrame, target: Dataset, disorder_ms: int = 0) -> Flow:
    """Build a flow that upserts per-feed record and user counts into a `KeyedTable`.

    Counts are computed over one-minute sliding windows.
    """
    hour = floor_div("window_ms", HOUR_MS)
    table = KeyedTable(target, FEED_RATES, monitoring.RATE_KEY, locality=hour)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as counts:
            table.upsert(
                monitoring.feed_rates(counts, table.lookup(counts, batch_id)), batch_id
            )

    updates = monitoring.count_feed_records(readings, disorder_ms=disorder_ms)
    return Flow.to_handler(updates, upsert_batch, table.read, "update")


def motion_windows(readings: DataFrame, target: Dataset, disorder_ms: int = 0) -> Flow:
    """Build a flow that upserts one motion sensor's aggregates into a `KeyedTable`.

    Aggregates are computed per user over ten-second windows.
    """
    windows = motion.motion_windows(readings, disorder_ms=disorder_ms)
    table = KeyedTable(target, windows.schema, ["user_id", "window_ms"])
    return Flow.to_handler(windows, table.upsert, table.read, "update")


def mistimed_readings(readings: DataFrame, target: Dataset) -> Flow:
    """Build a flow that writes readings too late or early for `motion_windows` to a file sink."""
    return Flow.to_files(motion.get_out_of_tolerance_readings(readings), target)


def motion_pairs(
    accelerometer: DataFrame,
    gyroscope: DataFrame,
    target: Dataset,
    disorder_ms: int = 0,
) -> Flow:
    """Build a flow that writes the two sensors' near-simultaneous record pairs to a file sink."""
    pairs = motion.motion_pairs(accelerometer, gyroscope, disorder_ms=disorder_ms)
    return Flow.to_files(pairs, target)


def activities(
    accelerometer: DataFrame, target: Dataset, state: Dataset, model: PipelineModel
) -> Flow:
    """Build a flow that upserts each window's predicted activity into a `KeyedTable`.

    The windows' samples are stored in `state`.
    """
    handler = LiveActivities(target, state, model)
    return Flow.to_handler(accelerometer, handler, handler.activities.read)


def build_decoded_readings_flow(
    raw: DataFrame, registry: Dataset, folder: Dataset
) -> Flow:
    """Build a flow from a `MESSAGES` stream to the readings and dead_letters tables in `folder`."""
    tables = MessageTables(folder)
    return Flow.to_handler(raw, MessageIngestor(registry, tables), tables.typed.read)


def build_message_stats_flow(
    raw: DataFrame, registry: Dataset, folder: Dataset
) -> Flow:
    """Build a flow from a `MESSAGES` stream to the stats and dead_letters tables in `folder`."""
    columns = *LOG_POSITION, "user_id", "time_ms", "session_id"
    message_fields = (DECODED_MESSAGES[name] for name in columns)
    schema = StructType(
        [*message_fields, USER_STATE["record_count"], USER_STATE["elapsed_cs"]]
    )
    table = AppendTable(folder / "stats", schema)
    counters = LiveCounters(
        folder / "counters", table.append, order=intake.MESSAGE_ORDER
    )
    handler = MessageIngestor(registry, MessageTables(folder), counters)
    return Flow.to_handler(raw, handler, table.read)


def _restore_counters(changelog: DataFrame | None) -> DataFrame | None:
    return (
        None if changelog is None else to_initial_states(get_latest_states(changelog))
    )


def _build_append_flow(updates: DataFrame, target: Dataset) -> Flow:
    table = AppendTable(target, updates.schema)
    return Flow.to_handler(updates, table.append, table.read, "update")
