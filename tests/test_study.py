"""Tests of the study dataset, shared log and user erasure against reference models and rebuilds."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from sensorloom.plans import live, service, study
from sensorloom.schemas import OUTPUT_SCHEMAS, SENSORS
from sensorloom.session import settings_applied, get_partition_settings
from sensorloom.sources.datasets import DatasetError
from tests import models, wire
from tests.compare import assert_same_rows
from tests.faults import crash_at
from tests.odd_data import DAY_MS
from tests.tables import (
    T0,
    load,
    load_readings,
    make_reading,
    read_saved_table,
    write_tables,
)
from tests.test_messages import (
    VALID_STATUSES,
    load_malformed_messages,
    fits,
    read_raw_columns,
)


def is_valid(sensor, row):
    has_valid_length = len(row.vals or []) == (1 if sensor == "light" else 3)
    is_complete = (
        sensor in SENSORS
        and None not in (row.user_id, row.time_ms)
        and has_valid_length
    )
    return is_complete and all(
        value is not None and math.isfinite(value) for value in row.vals
    )


def expected_study_readings(data_dir):
    """Return (origin, values) by (sensor, user, session, time), plus the invalid row count."""
    rows = [
        ("feed", r.sensor, r)
        for r in sorted(load_readings(data_dir), key=lambda r: r.seq)
    ]
    rows += [
        ("message", m.topic, m) for m in sorted(models.load_decoded_messages(data_dir))
    ]
    legacy_rows = sorted(load(data_dir, "legacy_readings"))
    rows += [
        ("legacy", (r.sensor or "").encode().lower().decode(), r) for r in legacy_rows
    ]
    valid_rows = [
        (origin, sensor, row) for origin, sensor, row in rows if is_valid(sensor, row)
    ]
    deduplicated, seen_keys = {}, set()
    for origin, sensor, row in valid_rows:
        if origin != "legacy" or (sensor, row.user_id, row.time_ms) not in seen_keys:
            session = "" if origin == "legacy" else row.session_id
            deduplicated.setdefault(
                (sensor, row.user_id, session, row.time_ms), (origin, row.vals)
            )
        seen_keys.add((sensor, row.user_id, row.time_ms))
    return deduplicated, len(rows) - len(valid_rows)


def test_study_dataset_matches_reference_model(spark, data_dir, tmp_path):
    (readings, n_invalid), recordings = expected_study_readings(data_dir), defaultdict(
        list
    )
    magnitudes_by_second = defaultdict(list)
    for (sensor, user, session, time_ms), (origin, vals) in readings.items():
        recordings[user, session].append((time_ms, origin))
        if sensor == "linear_acceleration":
            magnitudes_by_second[user, session, time_ms // 1000].append(
                math.hypot(*vals)
            )
    moving_seconds = Counter(
        key[:2]
        for key, magnitudes in magnitudes_by_second.items()
        if statistics.fmean(magnitudes) >= 1
    )
    expected = [
        (
            *key,
            *map(origins.count, ("feed", "message", "legacy")),
            min(times),
            max(times),
            moving_seconds[key],
        )
        for key, (times, origins) in (
            (key, zip(*rows)) for key, rows in recordings.items()
        )
    ]
    assert_same_rows(
        study.build_study_dataset(spark, data_dir, str(tmp_path)), expected
    )
    assert read_saved_table(spark, tmp_path / "quarantine").count() == n_invalid


def test_deduplicates_by_origin_priority_and_analyzes_all_origins(spark, tmp_path):
    def make_message(offset, partition, after_ms, lux):
        timestamp = datetime.fromtimestamp(T0 / 1000, UTC)
        return (
            offset,
            "light",
            partition,
            timestamp,
            wire.key("a"),
            wire.value(T0 + after_ms, "s", [lux]),
        )

    data_dir = write_tables(
        tmp_path / "in",
        light=[
            make_reading(9, "a", 0, vals=[1.0]),
            make_reading(1, "a", 5, vals=[math.nan]),
        ],
        sensor_messages=[
            make_message(0, 0, 0, 2.0),
            make_message(1, 1, 5, 3.0),
            make_message(7, 0, 5, 4.0),
        ],
        legacy_readings=[
            (1, "LIGHT", "a", T0 + 5, [5.0]),
            (2, "Light", "a", T0 + 6, [6.0]),
        ],
        schema_versions=wire.SCHEMA_VERSIONS,
    )
    for _ in range(2):
        study.build_study_dataset(spark, data_dir, str(tmp_path))
    readings_df = read_saved_table(spark, tmp_path / "all_sensors").select(
        "origin", "vals"
    )
    assert_same_rows(
        readings_df, [("feed", [1.0]), ("message", [4.0]), ("legacy", [6.0])]
    )
    rejected_df = read_saved_table(spark, tmp_path / "quarantine").select(
        "origin", "seq", "reason"
    )
    assert_same_rows(rejected_df, [("feed", 1, "not_finite")])
    exposure_df = read_saved_table(spark, tmp_path / "light_exposure")
    assert_same_rows(exposure_df.select("session_id"), [("s",), ("",)])
    for name in ("movement_episodes", "motion_features"):
        assert read_saved_table(spark, tmp_path / name).isEmpty()


def test_readings_without_duplicates_are_written_without_shuffle(spark, tmp_path):
    rows = [make_reading(seq, f"u{seq % 7}", seq * 37 % 200) for seq in range(200)]
    duplicate = (200, *rows[50][1:])
    data_dir = write_tables(
        tmp_path / "in",
        gyroscope=[duplicate, *rows],
        schema_versions=wire.SCHEMA_VERSIONS,
    )
    study.build_study_dataset(spark, data_dir, str(tmp_path))
    part_files = (tmp_path / "all_sensors").rglob("*.parquet")
    seqs_per_file = sorted(
        pq.ParquetFile(path).read()["seq"].to_pylist() for path in part_files
    )
    assert seqs_per_file == [[seq for seq in range(200) if seq != 50], [50]]


def test_partition_settings_scale_with_row_count_and_respect_overrides(spark):
    partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    assert [
        get_partition_settings(spark, n)[partitions_key] for n in (0, 10**8, 10**9)
    ] == ["8", "200", "2000"]
    split_size_key = "spark.sql.files.maxPartitionBytes"
    assert split_size_key in get_partition_settings(spark, 0)
    with settings_applied(spark, {split_size_key: "1g"}):
        assert split_size_key not in get_partition_settings(spark, 0)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_two_producers_share_counters_and_roster_after_crash(
    spark, tmp_path, request, tables
):
    data_dir = request.getfixturevalue(tables)
    LogEntry = Row("arrival_ms", "source", "user_id", "time_ms")
    feed_rows = [
        (r, ("feeds", r.sensor, 0, r.seq))
        for r in filter(fits, load_readings(data_dir))
    ]
    decoded = models.load_decoded_messages(data_dir)
    external_rows = [
        (m, ("other", *m[:3])) for m in decoded if m.status in VALID_STATUSES
    ]
    log = sorted(
        LogEntry(r.arrival_ms, source, r.user_id, r.time_ms)
        for r, source in feed_rows + external_rows
    )
    counters = {row.source: values for row, *values in models.counters(log)}
    expected, users = [], []
    for arrival_ms, source, user_id, _ in log:
        if user_id is not None:
            roster_size = None if user_id in users else len(users := [*users, user_id])
            expected.append(
                (
                    *source,
                    user_id,
                    arrival_ms,
                    *counters.get(source, [None] * 2),
                    roster_size,
                )
            )

    with crash_at("user_ids/batch=0"):
        live.stream_shared_topic(spark, data_dir, str(tmp_path))
    assert_same_rows(live.stream_shared_topic(spark, data_dir, str(tmp_path)), expected)
    snapshots_df = spark.read.parquet(str(tmp_path / "user_ids")).select(
        "roster_size", "ids"
    )
    assert_same_rows(
        snapshots_df, [(n + 1, sorted(users[: n + 1])) for n in range(len(users))]
    )
    assert_same_rows(
        read_raw_columns(spark, tmp_path / "dead_letters"),
        load_malformed_messages(data_dir),
    )
    unencodable_rows = [row for row in load_readings(data_dir) if not fits(row)]
    assert_same_rows(read_saved_table(spark, tmp_path / "quarantine"), unencodable_rows)


def test_shared_log_is_read_once_for_all_outputs(spark, tmp_path, started_queries):
    def make_message(offset, key, value):
        return (
            offset,
            "light",
            0,
            datetime.fromtimestamp(T0 // 1000 + offset, UTC),
            key,
            value,
        )

    value = wire.value(T0, "s", [1.0])
    messages = [make_message(1, wire.key("a"), value)] * 2
    messages += [
        make_message(2, wire.key(""), None),
        make_message(3, None, value),
        make_message(4, None, None),
    ]
    # The malformed key and value are synthetic test data.
    messages += [
        make_message(5, b"damaged", None),
        make_message(6, wire.key("b"), b"damaged"),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        light=[
            make_reading(1, "a", 0),
            make_reading(2, None, 1),
            make_reading(3, "a", 2, time_ms=None),
        ],
        sensor_messages=messages,
        schema_versions=wire.SCHEMA_VERSIONS,
    )
    result_df = live.stream_shared_topic(spark, data_dir, str(tmp_path))
    expected = [
        ("feeds", "light", 0, 1, "a", T0, 1, 0, 1),
        ("feeds", "light", 0, 3, "a", T0 + 2, None, None, None),
        ("other", "light", 0, 1, "a", T0 + 1_000, 2, 100, None),
        ("other", "light", 0, 2, "", T0 + 2_000, None, None, 2),
    ]
    assert_same_rows(result_df, expected)
    assert_same_rows(
        read_raw_columns(spark, tmp_path / "dead_letters"),
        load_malformed_messages(data_dir),
    )

    sources = [
        s for q in started_queries for batch in q.recentProgress for s in batch.sources
    ]
    n_read = sum(
        source.numInputRows for source in sources if "inbox" in source.description
    )
    assert n_read == read_saved_table(spark, tmp_path / "all_sensors_log").count() == 9
    assert not [f for f in result_df.inputFiles() if "all_sensors_log" in f]


def test_empty_shared_log_produces_no_rows(spark, tmp_path):
    data_dir = write_tables(tmp_path, schema_versions=wire.SCHEMA_VERSIONS)
    assert_same_rows(live.stream_shared_topic(spark, data_dir), [])


def test_rejects_consumer_checkpoints_created_without_decoded_log(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", schema_versions=wire.SCHEMA_VERSIONS)
    (tmp_path / "checkpoints" / "stats").mkdir(parents=True)
    with pytest.raises(DatasetError, match="use a new output folder"):
        live.stream_shared_topic(spark, data_dir, str(tmp_path))


def test_erasure_reports_daily_counts_and_purges_user_data(spark, tmp_path):
    saved_state = (1, "000.00", "", T0, "")
    data_dir = write_tables(
        tmp_path / "in",
        linear_acceleration=[
            make_reading(1, "withdrawn", 0),
            make_reading(2, None, DAY_MS),
        ],
        light=[make_reading(1, "back", DAY_MS), make_reading(2, "withdrawn", DAY_MS)],
        state_changelog=[
            (1, "back", None),
            (2, "back", saved_state),
            (3, "withdrawn", None),
        ],
    )
    out = tmp_path / "out"
    monday = date(2024, 3, 4)
    tuesday = date(2024, 3, 5)
    counts = [(3, 2, 1), (1, 1, 0), (2, 1, 1), (1, 1, 1)]
    expected = [(name, monday, 1, 0, 0) for name in OUTPUT_SCHEMAS]
    expected += [
        (name, tuesday, *row) for name, row in zip(OUTPUT_SCHEMAS, counts, strict=True)
    ]
    assert_same_rows(study.erase_deleted_users(spark, data_dir, str(out)), expected)
    assert not any(b"withdrawn" in path.read_bytes() for path in out.rglob("*.parquet"))
    assert read_saved_table(spark, out / "folders_to_delete").isEmpty()

    study.erase_deleted_users(spark, data_dir, str(out))
    assert all(
        [path.name for path in (out / name).glob("v*")] == ["v2"]
        for name in OUTPUT_SCHEMAS
    )


def test_erasure_after_crash_matches_rebuild_and_lists_stale_versions(
    spark, odd_dir, tmp_path
):
    erased_users = ("shared", "", "Ann")
    out = tmp_path / "out"
    service.run_service_batch(spark, odd_dir, str(out))
    tombstones = [(n, user, None) for n, user in enumerate(erased_users)]
    changelog_only_dir = write_tables(tmp_path / "log", state_changelog=tombstones)
    with crash_at("stats/v2"):
        study.erase_deleted_users(spark, changelog_only_dir, str(out))
    study.erase_deleted_users(spark, changelog_only_dir, str(out))

    retained_rows = {
        s: [row for row in load(odd_dir, s) if row.user_id not in erased_users]
        for s in SENSORS
    }
    service.run_service_batch(
        spark, write_tables(tmp_path / "rest", **retained_rows), str(tmp_path / "new")
    )
    for name in OUTPUT_SCHEMAS:
        assert_same_rows(
            read_saved_table(spark, out / name),
            read_saved_table(spark, tmp_path / "new" / name),
        )
    stale_dirs = [
        (str(path),) for name in OUTPUT_SCHEMAS for path in (out / name).glob("v1")
    ]
    assert len(stale_dirs) == len(OUTPUT_SCHEMAS)
    assert_same_rows(read_saved_table(spark, out / "folders_to_delete"), stale_dirs)
