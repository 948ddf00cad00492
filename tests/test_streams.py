"""Streaming flow tests: crash recovery, lagging feeds, late duplicates and state retention."""

from datetime import UTC, datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from sensorloom.plans import feeds, live, roster, stats
from sensorloom.schemas import INPUT_SCHEMAS, MESSAGES, READINGS, SENSORS, STATS
from sensorloom.session import settings_applied
from sensorloom.sources.datasets import Dataset
from sensorloom.sources.inputs import get_input_dataset
from sensorloom.sources.tables import AppendTable
from sensorloom.streaming import outputs, replay
from sensorloom.streaming.bundles import group_within_batches
from sensorloom.streaming.flows import (
    STATE_PARTITIONS_SETTING,
    Flow,
    catch_up,
    get_state_partition_count,
)
from sensorloom.streaming.intake import MessageTables, DedupPrefilter
from sensorloom.streaming.motion import motion_pairs
from sensorloom.streaming.watermarks import LateRowFilter
from tests import models, wire
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.faults import crash_at
from tests.odd_data import DAY_MS
from tests.tables import T0, write_stream_file, frame, load, make_reading, write_tables
from tests.test_jobs_against_sql import SQL_BY_JOB


class StreamHarness:
    """Manage a flow's test directories and run it one micro-batch at a time."""

    def __init__(self, spark, base_dir):
        self._spark, self._folder = spark, base_dir
        self.out = Dataset(str(base_dir / "out"))

    def stream(self, source_dir="in", schema=READINGS):
        (self._folder / source_dir).mkdir()
        return Dataset(str(self._folder / source_dir)).read_stream(self._spark, schema)

    def feed(self, flow, rows, source_dir="in", schema=READINGS):
        """Write `rows`, run the flow from its checkpoint, and return the final state row count."""
        write_stream_file(self._folder / source_dir, rows, schema)
        query = flow.start(str(self._folder / "checkpoint"))
        query.awaitTermination()
        return sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )


@pytest.fixture
def bench(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def row(seq, user_id, after_ms, **fields):
    return "gyroscope", *make_reading(seq, user_id, after_ms, **fields)


def message(offset, topic, epoch_ms):
    timestamp = datetime.fromtimestamp(0, UTC) + timedelta(milliseconds=epoch_ms)
    return offset, topic, 0, timestamp, wire.key("a"), wire.value(epoch_ms, "s", [1.0])


@pytest.mark.parametrize(
    ("job", "statement", "folder", "published"),
    [
        (live.stream_consolidate_sensors, feeds.ALL_SENSORS_SQL, "inbox/2", True),
        (live.stream_session_stats, stats.SESSION_STATS_SQL, "stats/batch=1", False),
        (live.stream_latest_stats, live.CURRENT_COUNTERS_SQL, "latest_stats/b1", True),
        (
            live.stream_user_roster,
            roster.ROSTER_SNAPSHOTS_SQL,
            "user_ids/batch=1",
            False,
        ),
        (live.stream_first_seen, live.FIRST_SEEN_SQL, "first_seen/batch=0", True),
        (
            live.stream_dedupe_resends,
            live.DEDUPLICATED_READINGS_SQL,
            "readings/batch=2",
            False,
        ),
        (live.stream_feed_rates, live.FEED_RATES_SQL, "feed_rates/b2", True),
        (
            live.stream_motion_windows,
            live.MOTION_WINDOWS_SQL,
            "motion_windows/b0",
            True,
        ),
    ],
    ids=[
        "consolidate",
        "stats",
        "latest",
        "roster",
        "first seen",
        "dedupe",
        "rates",
        "windows",
    ],
)
def test_replay_recovers_from_crash(
    spark, odd_dir, tmp_path, job, statement, folder, published
):
    with crash_at(folder, published):
        job(spark, odd_dir, str(tmp_path))
    assert_matches_sql(job(spark, odd_dir, str(tmp_path)), statement, odd_dir)


def test_latest_stats_handle_burst_longer_than_compaction_interval(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(replay, "MIN_DELIVERIES", 12)
    rows = [
        make_reading(seq, "busy" if seq else "silent", 337 * seq) for seq in range(120)
    ]
    data_dir = write_tables(tmp_path / "in", light=rows)
    latest_stats_df = live.stream_latest_stats(spark, data_dir, str(tmp_path))
    assert (tmp_path / "latest_stats" / "b11").exists()
    assert_matches_sql(latest_stats_df, live.CURRENT_COUNTERS_SQL, data_dir)


def test_streaming_counters_split_hot_key_with_identical_timestamps(
    spark, bench, tiny_slices
):
    flow = outputs.stats(
        bench.stream(), AppendTable(bench.out / "stats", STATS), bench.out / "s"
    )
    for start_seq in (1, 21):
        bench.feed(flow, [row(seq, "a", 0) for seq in range(start_seq, start_seq + 20)])
    assert_same_rows(
        flow.read(spark).select("seq", "record_count"), [(n, n) for n in range(1, 41)]
    )


def test_lagging_feed_does_not_rewind_or_reset_counters(spark, bench):
    flow = outputs.stats(
        bench.stream(), AppendTable(bench.out / "stats", STATS), bench.out / "s"
    )
    bench.feed(flow, [row(1, "a", 20_000), row(2, "a", 21_000)])
    bench.feed(flow, [row(3, "a", 0), row(4, "a", 20_500), row(5, "a", 21_250)])
    expected = [
        (1, "000.00"),
        (2, "001.00"),
        (3, "001.00"),
        (4, "001.00"),
        (5, "001.25"),
    ]
    assert_same_rows(flow.read(spark).select("record_count", "time_sum_sec"), expected)


def test_burst_closes_after_exactly_five_seconds_of_inactivity(spark, bench):
    flow = outputs.closed_bursts(bench.stream(), bench.out)
    assert bench.feed(flow, [row(1, "a", 0), row(2, "b", 4_999)]) == 2
    assert bench.feed(flow, [row(3, "a", 4_999), row(4, "b", 9_998)]) == 2
    assert flow.read(spark).isEmpty()
    assert bench.feed(flow, [row(5, "b", 9_999)]) == 1
    assert_same_rows(flow.read(spark), [("a", T0, T0 + 4_999, 2, "s")])


def test_counts_rows_within_allowed_lateness_and_quarantines_late_rows(
    spark, bench, caplog
):
    late_filter = LateRowFilter(bench.stream(), bench.out, disorder_ms=DAY_MS)
    rates_flow = outputs.feed_rates(
        late_filter.on_time, bench.out / "rates", disorder_ms=DAY_MS
    )
    out_of_range_row = row(4, "a", 0, arrival_ms=2**63 - 1)
    for rows in (
        [row(1, "a", 2 * DAY_MS), out_of_range_row],
        [row(2, "a", DAY_MS), row(3, "a", DAY_MS - 1)],
    ):
        bench.feed(late_filter.flow, rows)
        catch_up({"rates": rates_flow}, bench.out / "checkpoints")
    assert_same_rows(
        late_filter.flow.read(spark), [row(3, "a", DAY_MS - 1), out_of_range_row]
    )
    assert caplog.text.count("late rows went to") == 2
    windows = [
        (T0 + days * DAY_MS - 10_000 * step, 1) for days in (1, 2) for step in range(6)
    ]
    assert_same_rows(rates_flow.read(spark).select("window_ms", "n_records"), windows)


@pytest.mark.parametrize(("per_feed", "late"), [(False, [(2,), (3,)]), (True, [(3,)])])
def test_lagging_feed_is_late_only_with_shared_watermark(spark, bench, per_feed, late):
    late_filter = LateRowFilter(bench.stream(), bench.out, per_feed=per_feed)
    bench.feed(late_filter.flow, [row(1, "a", DAY_MS)])
    bench.feed(late_filter.flow, [("light", *make_reading(2, "a", 0)), row(3, "a", 0)])
    assert_same_rows(late_filter.flow.read(spark).select("seq"), late)


def test_late_filter_rescans_only_batches_with_late_rows(spark, bench, started_queries):
    late_filter = LateRowFilter(bench.stream(), bench.out, per_feed=True)
    bench.feed(late_filter.flow, [row(1, "a", DAY_MS), row(2, "a", DAY_MS)])
    assert spark.read.parquet((bench.out / "late_readings").location).isEmpty()
    bench.feed(late_filter.flow, [row(3, "a", DAY_MS), row(4, "a", 0)])
    assert [sum(p.numInputRows for p in q.recentProgress) for q in started_queries] == [
        2,
        4,
    ]


def test_late_filter_preserves_edge_case_rows_and_watermarks_after_crash(spark, bench):
    late_filter = LateRowFilter(
        bench.stream(), bench.out, disorder_ms=10, per_feed=True
    )
    edge_case_rows = [
        row(1, None, 100),
        *[row(2, "", 100, time_ms=None, vals=None)] * 2,
    ]
    unknown_sensor_row = ("barometer", *make_reading(3, "a", 50))
    out_of_order_row = row(4, "a", 90)
    null_arrival_row = row(5, "a", 0, arrival_ms=None)
    late_rows = [row(6, "a", 89), ("barometer", *make_reading(7, "a", 39))]
    with crash_at("on_time_readings/batch=0", published=True):
        bench.feed(late_filter.flow, edge_case_rows)
    for rows in (
        [unknown_sensor_row],
        [out_of_order_row],
        [],
        [null_arrival_row],
        late_rows,
    ):
        bench.feed(late_filter.flow, rows)
    on_time_df = AppendTable(bench.out / "on_time_readings", READINGS).read(spark)
    assert_same_rows(
        on_time_df, [*edge_case_rows, unknown_sensor_row, out_of_order_row]
    )
    assert_same_rows(late_filter.flow.read(spark), [null_arrival_row, *late_rows])


@pytest.fixture(scope="module")
def epoch_dir(tmp_path_factory):
    """Write readings and messages that arrive before, at and just after the Unix epoch."""
    times = [-700_001, -700_000, -9_000, -1, 0, 500, 900, 30_000]
    rows = [
        make_reading(seq, "a", ts - T0, time_ms=ts // 2 * 2)
        for seq, ts in enumerate(times)
    ]
    messages = [message(offset, "light", ts) for offset, ts in enumerate(times)]
    tables = {"sensor_messages": messages, "schema_versions": wire.SCHEMA_VERSIONS}
    return write_tables(
        tmp_path_factory.mktemp("epoch"), **dict.fromkeys(SENSORS, rows), **tables
    )


@pytest.mark.parametrize(
    "job",
    [
        live.stream_closed_bursts,
        live.stream_dedupe_resends,
        live.stream_feed_rates,
        live.stream_motion_pairs,
        live.stream_motion_windows,
    ],
)
def test_rows_near_unix_epoch_are_not_late(spark, epoch_dir, job):
    assert_matches_sql(job(spark, epoch_dir), SQL_BY_JOB[job], epoch_dir)


@pytest.mark.parametrize(
    "job", [live.stream_ingest_messages, live.stream_messages_to_stats]
)
def test_messages_near_unix_epoch_are_not_late(spark, epoch_dir, job):
    assert_same_rows(
        job(spark, epoch_dir).select("log_offset"), [(n,) for n in range(8)]
    )


def test_future_state_timestamp_gives_negative_duration_until_gap_resets_it(
    spark, tmp_path
):
    times = [0, 500, 1_000, 600_000, 600_250, 1_200_000]
    data_dir = write_tables(
        tmp_path,
        light=[make_reading(seq, "a", after_ms) for seq, after_ms in enumerate(times)],
        state_changelog=[(1, "a", (100, "002.00", "", T0 + 3_600_000, ""))],
    )
    expected = [
        (0, 101, "-3598.00", "-000.03"),
        (1, 102, "-3597.50", "-000.03"),
        (2, 103, "-3597.00", "-000.03"),
        (3, 0, "000.00", "000.00"),
        (4, 1, "000.25", "004.00"),
        (5, 0, "000.00", "000.00"),
    ]
    columns = "seq", "record_count", "time_sum_sec", "count_per_second"
    assert_same_rows(
        live.stream_resume_session_stats(spark, data_dir).select(*columns), expected
    )


def test_returning_user_is_counted_once_per_window(spark, bench, monkeypatch):
    monkeypatch.setattr("sensorloom.sources.tables.SMALL_BYTES", 0)
    flow = outputs.feed_rates(bench.stream(), bench.out)
    bench.feed(flow, [row(1, "a", 0), row(2, None, 1)])
    bench.feed(flow, [row(3, "a", 10_000), row(4, "", 10_001)])
    expected = [(T0 + 10_000 * step, 4, 2) for step in range(-4, 1)]
    expected += [(T0 - 50_000, 2, 1), (T0 + 10_000, 2, 2)]
    assert_same_rows(
        flow.read(spark).select("window_ms", "n_records", "n_users"), expected
    )


@pytest.mark.parametrize(
    "job", [live.stream_resume_session_stats, live.stream_user_roster]
)
def test_state_lookup_and_compaction_preserve_results(spark, odd_dir, monkeypatch, job):
    monkeypatch.setattr("sensorloom.sources.tables.SMALL_BYTES", 0)
    monkeypatch.setattr("sensorloom.sources.tables.COMPACTION_STEP", 2)
    assert_matches_sql(job(spark, odd_dir), SQL_BY_JOB[job], odd_dir)


def test_dropped_duplicate_extends_ten_minute_dedup_window(spark, bench):
    flow = outputs.clean_readings(bench.stream(), bench.out)
    for seq, after_ms in enumerate([1, 2, 600_002, 1_200_003]):
        bench.feed(flow, [row(seq, "a", after_ms, time_ms=0)])
    assert_same_rows(flow.read(spark).select("seq"), [(0,), (3,)])


def test_backlog_stores_only_duplicates_and_batch_boundary_rows_in_state(
    spark, tmp_path, monkeypatch
):
    queries, original_start = [], Flow.start

    def start_spy(flow, checkpoint):
        queries.append(original_start(flow, checkpoint))
        return queries[-1]

    monkeypatch.setattr(Flow, "start", start_spy)
    rows = [make_reading(seq, "a", 300_000 * seq) for seq in range(900)]
    rows += [make_reading(900, "a", 30_600_000, time_ms=T0 + 30_000_000)]
    data_dir = write_tables(tmp_path, light=rows)
    deduplicated_df = live.stream_dedupe_resends(spark, data_dir)
    assert_same_rows(deduplicated_df, [("light", *fields) for fields in rows[:-1]])
    batches = [progress for query in queries for progress in query.recentProgress]
    assert (
        0
        < sum(state.numRowsUpdated for b in batches for state in b.stateOperators)
        < 50
    )


def test_deduplicates_across_batches_with_inclusive_window_boundary(spark, bench):
    prefilter = DedupPrefilter(bench.stream(), bench.out, disorder_ms=DAY_MS)
    dedup_flow = outputs.clean_readings(
        prefilter.on_time, bench.out / "clean", disorder_ms=DAY_MS
    )
    first = [
        (1, "lone", 0),
        (2, None, 0),
        (3, "a", DAY_MS - 600_001),
        (4, "b", DAY_MS - 600_000),
    ]
    first += [(5, "c", 2 * DAY_MS), (6, "d", 2 * DAY_MS)]
    second = [(7, "a", DAY_MS), (8, "b", DAY_MS), (9, "c", 2 * DAY_MS + 600_000)]
    second += [(10, "d", 2 * DAY_MS + 600_001), (11, "e", 9 * DAY_MS)]
    for batch in (first, second):
        bench.feed(prefilter.flow, [row(*fields, time_ms=0) for fields in batch])
        catch_up({"clean": dedup_flow}, bench.out / "checkpoints")
    assert_same_rows(
        dedup_flow.read(spark).select("seq"), [(n,) for n in (1, 3, 4, 5, 6, 7, 10, 11)]
    )


@pytest.mark.parametrize(
    "output", [outputs.clean_readings, outputs.feed_rates, outputs.motion_windows]
)
def test_state_does_not_grow_with_time(bench, output):
    flow = output(bench.stream(), bench.out)
    initial_state_size = bench.feed(flow, [row(0, "a", 0)])
    history = [row(seq, f"u{seq}", 61_000 * seq) for seq in range(1, 50)]
    assert bench.feed(flow, [*history, row(99, "a", DAY_MS)]) == initial_state_size


def test_stream_join_buffers_for_lagging_stream_then_evicts_state(
    spark, bench, tmp_path
):
    flow = outputs.motion_pairs(bench.stream("accel"), bench.stream("gyro"), bench.out)
    assert bench.feed(flow, [row(n, "a", n * DAY_MS) for n in range(20)], "accel") == 20
    bench.feed(flow, [row(n, "a", n * DAY_MS + 50) for n in range(20)], "gyro")
    # After a restart, Spark advances the global watermark only once it has rows from both streams.
    write_stream_file(tmp_path / "accel", [row(20, "a", 20 * DAY_MS)], READINGS)
    assert bench.feed(flow, [row(20, "a", 20 * DAY_MS + 50)], "gyro") <= 3
    pairs_df = flow.read(spark).select("accel_seq", "gyro_seq", "delta_ms")
    assert_same_rows(pairs_df, [(n, n, 50) for n in range(21)])


def test_delayed_and_redelivered_messages_are_written_exactly_once(
    spark, bench, sample_dir
):
    registry = get_input_dataset(sample_dir, "schema_versions")
    messages = load(sample_dir, "sensor_messages")
    flow = outputs.build_decoded_readings_flow(
        bench.stream(schema=MESSAGES), registry, bench.out
    )
    first_batch = [m for m in messages if m.topic != "gyroscope" and m.log_offset % 5]
    for batch in (first_batch, messages, messages[::3]):
        assert bench.feed(flow, batch, schema=MESSAGES) == 0
    written_df = (
        MessageTables(bench.out).routes(spark).select("topic", "shard", "log_offset")
    )
    assert_same_rows(
        written_df,
        [decoded[:3] for decoded in models.load_decoded_messages(sample_dir)],
    )


def test_picks_up_new_schema_id_and_redrives_dead_letters(spark, bench, tmp_path):
    def register_schemas(versions):
        write_stream_file(
            tmp_path / "registry", versions, INPUT_SCHEMAS["schema_versions"]
        )

    def collect_routes():
        return sorted(
            collect_rows(tables.routes(spark).select("log_offset", "route", "user_id"))
        )

    registry = Dataset(str(tmp_path / "registry"))
    tables = MessageTables(bench.out)
    latest_versions = [
        version
        for version in wire.SCHEMA_VERSIONS
        if version[0] == wire.VALUE_SCHEMA_IDS[-1]
    ]
    register_schemas(
        [version for version in wire.SCHEMA_VERSIONS if version not in latest_versions]
    )
    flow = outputs.build_decoded_readings_flow(
        bench.stream(schema=MESSAGES), registry, bench.out
    )
    # The second value is deliberately malformed.
    first_batch = [
        message(-1, "light", T0),
        (*message(1, "light", T0)[:-1], b"damaged"),
    ]
    with crash_at("readings/batch=0"):
        bench.feed(flow, first_batch, schema=MESSAGES)
    register_schemas(latest_versions)
    bench.feed(flow, [message(2, "light", T0)], schema=MESSAGES)
    assert collect_routes() == [(-1, "dead", None), (1, "dead", None), (2, "live", "a")]

    with crash_at("batch=-1"):
        tables.redrive(spark, registry)
    assert [tables.redrive(spark, registry) for _ in range(2)] == [1, 0]
    bench.feed(flow, first_batch, schema=MESSAGES)
    assert collect_routes() == [
        (-1, "redriven", "a"),
        (1, "dead", None),
        (2, "live", "a"),
    ]


def test_skewed_motion_join_spreads_pairs_across_partitions(spark):
    skewed_df = frame(
        spark, [row(seq, "a", 0) for seq in range(300)], READINGS
    ).coalesce(1)
    with settings_applied(spark, {"spark.sql.adaptive.enabled": "false"}):
        sizes = (
            motion_pairs(skewed_df, skewed_df)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert (
        sum(size for _, size in sizes) == 300 * 300 > 4 * max(size for _, size in sizes)
    )


def test_state_partitions_are_configurable_and_cluster_default_has_minimum(
    spark, bench, tmp_path
):
    with settings_applied(spark, {STATE_PARTITIONS_SETTING: "3"}):
        bench.feed(outputs.first_seen(bench.stream(), bench.out), [row(1, "a", 0)])
    assert len(list((tmp_path / "checkpoint/state/0").glob("[0-9]*"))) == 3
    fake_context = SimpleNamespace(master="yarn", defaultParallelism=2)
    assert (
        get_state_partition_count(SimpleNamespace(conf={}, sparkContext=fake_context))
        == 200
    )


def test_group_within_batches_reduces_row_count_without_data_loss(spark):
    # Two of the keys differ only after a NUL byte.
    key_expr = (
        "array('a' || char(0) || 'b', 'a' || char(0) || 'c', NULL)[id % 3] AS key"
    )
    input_df = spark.range(60_000, numPartitions=2).selectExpr(key_expr, "id")
    grouped_df = group_within_batches(input_df, ["key"], "id")
    assert grouped_df.count() < 30
    assert_same_rows(grouped_df.selectExpr("key", "explode(id)"), input_df)
