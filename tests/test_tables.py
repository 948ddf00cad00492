"""Tests for persisted tables under reruns, replayed batches and write failures."""

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.types import LongType, StringType

from sensorloom.plans import (
    feeds,
    live,
    messages,
    recordings,
    roster,
    signals,
    state,
    stats,
)
from sensorloom.schemas import FEED, READINGS, SENSORS, build_schema
from sensorloom.sources.datasets import Dataset, DatasetError
from sensorloom.sources.tables import AppendTable, KeyedTable, save
from tests import models
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.faults import crash_at
from tests.odd_data import DAY_MS
from tests.tables import (
    T0,
    frame,
    load,
    load_readings,
    make_reading,
    read_saved_table,
    write_tables,
)

KEY_VALUE_SCHEMA = build_schema(key=StringType(), value=LongType())
UPSERT_JOBS = {
    state.upsert_user_state: state.CURRENT_STATE_SQL,
    recordings.upsert_recording_sessions: recordings.RECORDING_CATALOGUE_SQL,
}


def test_failed_write_preserves_previous_version(spark, tmp_path):
    dataset = Dataset(str(tmp_path))
    with pytest.raises(DatasetError, match="has not been written"):
        read_saved_table(spark, tmp_path)
    first_version_df = save(frame(spark, [("a", 1)], KEY_VALUE_SCHEMA), dataset)
    with crash_at("v2"):
        save(frame(spark, [("b", 2)], KEY_VALUE_SCHEMA), dataset)
    assert_same_rows(read_saved_table(spark, tmp_path), [("a", 1)])

    save(frame(spark, [("c", 3)], KEY_VALUE_SCHEMA), dataset)
    assert_same_rows(read_saved_table(spark, tmp_path), [("c", 3)])
    assert_same_rows(first_version_df, [("a", 1)])


def test_batch_append_is_idempotent(spark, tmp_path):
    table = AppendTable(Dataset(str(tmp_path / "table")), KEY_VALUE_SCHEMA)
    assert table.read(spark).isEmpty()
    for batch_id in (0, 2, 2):
        table.append(frame(spark, [("a", batch_id)], KEY_VALUE_SCHEMA), batch_id)
    assert_same_rows(table.read(spark), [("a", 0), ("a", 2)])
    assert_same_rows(table.read(spark, before=2), [("a", 0)])
    with pytest.raises(DatasetError, match="ahead of the checkpoint"):
        table.append(frame(spark, [("b", 0)], KEY_VALUE_SCHEMA), 0)


@pytest.mark.parametrize("small_bytes", [0, 1 << 20])
def test_keyed_table_matches_dict_semantics(spark, tmp_path, monkeypatch, small_bytes):
    monkeypatch.setattr("sensorloom.sources.tables.COMPACTION_STEP", 3)
    monkeypatch.setattr("sensorloom.sources.tables.SMALL_BYTES", small_bytes)
    rng = random.Random(0)
    expected = {"a": -1, "untouched": -1}
    initial_df = frame(spark, list(expected.items()), KEY_VALUE_SCHEMA)
    table = KeyedTable(Dataset(str(tmp_path)), KEY_VALUE_SCHEMA, ["key"], initial_df)
    for batch_id in (0, 1, 2, 3, 5, 6):
        keys = rng.sample(["", "a", "b", "c"], (batch_id + 2) % 4)
        updates_df = frame(
            spark,
            [(key, rng.choice([None, batch_id])) for key in keys],
            KEY_VALUE_SCHEMA,
        )
        for _ in range(2):
            table.upsert(updates_df, batch_id)
        assert_same_rows(table.read(spark, before=batch_id), expected.items())
        lookup_rows = set(collect_rows(table.lookup(updates_df, before=batch_id)))
        assert (
            {item for item in expected.items() if item[0] in keys}
            <= lookup_rows
            <= expected.items()
        )
        expected.update(collect_rows(updates_df))
        assert_same_rows(table.read(spark), expected.items())
    assert len({path.split("/")[-2] for path in table.read(spark).inputFiles()}) <= 3


def test_small_batches_do_not_shuffle_or_rewrite_other_keys(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr("sensorloom.sources.tables.COMPACTION_STEP", 3)
    monkeypatch.setattr("sensorloom.sources.tables.SMALL_BYTES", 100_000)
    table = KeyedTable(Dataset(str(tmp_path)), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(spark.range(100_000).selectExpr("string(id) AS key", "0L AS value"), 0)
    for batch_id in range(1, 8):
        table.upsert(frame(spark, [("7", batch_id)], KEY_VALUE_SCHEMA), batch_id)
        assert spark.read.parquet(str(tmp_path / f"b{batch_id}")).count() == 1

    lookup_df = table.lookup(
        frame(spark, [("7", 0), ("8", 0), ("new", 0)], KEY_VALUE_SCHEMA), before=8
    )
    lookup_df.explain()
    pre_shuffle_plan = capsys.readouterr().out.partition("Exchange hashpartitioning")[2]
    assert "BroadcastHashJoin" in pre_shuffle_plan and "In(_bucket" in pre_shuffle_plan
    assert_same_rows(lookup_df, [("7", 7), ("8", 0)])


def test_feed_schema_mismatch_is_reported_before_writing(spark, tmp_path):
    for sensor in SENSORS:
        feed_df = frame(spark, [make_reading(1, "a", 0)], FEED)
        if sensor == "light":
            feed_df = feed_df.withColumn(
                "vals", feed_df.vals.cast("array<double>")
            ).drop("seq")
        feed_df.write.parquet(str(tmp_path / "in" / f"{sensor}.parquet"))
    with pytest.raises(
        DatasetError, match=r"light.*seq is missing.*vals is array<double>"
    ):
        feeds.consolidate_sensors(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_missing_session_column_uses_default(spark, tmp_path):
    feed_df = frame(spark, [make_reading(1, "a", 0)], FEED).drop("session_id")
    for sensor in SENSORS:
        feed_df.write.parquet(str(tmp_path / f"{sensor}.parquet"))
    merged_df = feeds.consolidate_sensors(spark, str(tmp_path))
    assert_same_rows(
        merged_df.select("sensor", "session_id"), [(name, "") for name in SENSORS]
    )


def test_validation_splits_input_into_clean_and_quarantined_rows(
    spark, odd_dir, tmp_path
):
    rejected_rows = feeds.validate_readings(spark, odd_dir, str(tmp_path)).collect()
    output_dfs = [
        read_saved_table(spark, tmp_path / name) for name in ("clean", "quarantine")
    ]
    rows = [row for df in output_dfs for row in collect_rows(df.select(READINGS.names))]
    assert_same_rows(rows, load_readings(odd_dir))
    failure_counts = read_saved_table(spark, tmp_path / "failure_counts").collect()
    assert sum(row.n_rows for row in failure_counts) == sum(
        len(row.reasons) for row in rejected_rows
    )
    for sensor, reason, n_rows in failure_counts:
        assert n_rows == sum(
            row.sensor == sensor and reason in row.reasons for row in rejected_rows
        )


def test_avro_archive_is_lossless_and_partitioned_by_sensor_and_day(
    spark, odd_dir, tmp_path
):
    feeds.avro_archive_roundtrip(spark, odd_dir, str(tmp_path))
    archived_df = feeds.avro_archive_roundtrip(spark, odd_dir, str(tmp_path))
    combined_df = archived_df.drop("day").unionByName(
        read_saved_table(spark, tmp_path / "quarantine")
    )
    assert_same_rows(combined_df, load_readings(odd_dir))
    avro_files = list(tmp_path.glob("archive/v2/sensor=light/day=2024-03-04/*.avro"))
    assert {path.read_bytes()[:4] for path in avro_files} == {b"Obj\x01"}


def test_legacy_rows_with_unknown_sensors_are_quarantined(spark, odd_dir, tmp_path):
    conformed_df = feeds.conform_legacy_readings(spark, odd_dir, str(tmp_path))
    combined_df = conformed_df.unionByName(
        read_saved_table(spark, tmp_path / "quarantine")
    )
    assert_same_rows(
        combined_df.select("seq"),
        [(row.seq,) for row in load(odd_dir, "legacy_readings")],
    )


def test_backfill_is_atomic_and_idempotent(spark, odd_dir, tmp_path):
    feeds.consolidate_sensors(spark, odd_dir, str(tmp_path))
    with crash_at("all_sensors/v1+1"):
        feeds.merge_legacy_readings(spark, odd_dir, str(tmp_path))
    assert read_saved_table(spark, tmp_path / "all_sensors").count() == len(
        load_readings(odd_dir)
    )

    feeds.merge_legacy_readings(spark, odd_dir, str(tmp_path))
    written_paths = set((tmp_path / "all_sensors").rglob("*"))
    merged_df = feeds.merge_legacy_readings(spark, odd_dir, str(tmp_path))
    assert set((tmp_path / "all_sensors").rglob("*")) == written_paths
    assert_matches_sql(merged_df, feeds.BACKFILLED_READINGS_SQL, odd_dir)
    assert (
        read_saved_table(spark, tmp_path / "all_sensors").count() == merged_df.count()
    )


def test_backfill_quarantines_invalid_legacy_rows(spark, tmp_path):
    rows = [
        ("LIGHT", "a", 5),
        ("sound", "a", 5),
        ("light", None, 5),
        ("light", "a", None),
    ]
    legacy_rows = [(seq, *row, [1.0]) for seq, row in enumerate(rows)]
    data_dir = write_tables(tmp_path / "in", legacy_readings=legacy_rows)
    merged_df = feeds.merge_legacy_readings(spark, data_dir, str(tmp_path))
    assert_same_rows(merged_df, [("legacy", "light", 0, "a", 5, "", [1.0], 5)])
    rejected_df = read_saved_table(spark, tmp_path / "quarantine").select(
        "seq", "reason"
    )
    assert_same_rows(
        rejected_df, [(1, "unknown_sensor"), (2, "no_key"), (3, "tombstone")]
    )


@pytest.mark.parametrize(
    "job", [feeds.consolidate_sensors, live.stream_consolidate_sensors]
)
def test_downstream_jobs_read_saved_all_sensors_table(spark, odd_dir, tmp_path, job):
    job(spark, odd_dir, str(tmp_path))
    assert_matches_sql(
        stats.latest_stats(spark, str(tmp_path)), stats.LATEST_STATS_SQL, odd_dir
    )
    exposure_df = signals.light_exposure(spark, str(tmp_path))
    assert_matches_sql(exposure_df, signals.LIGHT_EXPOSURE_SQL, odd_dir)


def test_downstream_jobs_read_ingested_messages(spark, odd_dir, tmp_path):
    messages.ingest_messages(spark, odd_dir, str(tmp_path))
    valid_messages = [
        m
        for m in models.load_decoded_messages(odd_dir)
        if m.status in ("ok", "tombstone")
    ]
    expected = Counter(
        m.user_id
        for m in valid_messages
        if m.topic == "light" and m.user_id is not None
    )
    users_df = roster.first_seen_users(spark, str(tmp_path))
    assert_same_rows(users_df.select("user_id", "n_records"), expected.items())


def test_resuming_from_saved_roster_emits_only_new_users(spark, odd_dir, tmp_path):
    out_dir = str(tmp_path / "out")
    roster_size = max(
        row.roster_size
        for row in roster.resume_user_roster(spark, odd_dir, out_dir).collect()
    )
    assert (
        read_saved_table(spark, tmp_path / "out" / "known_users").count() == roster_size
    )
    assert roster.resume_user_roster(spark, odd_dir, out_dir).isEmpty()
    new_data_dir = write_tables(
        tmp_path / "later",
        light=[make_reading(1, "gone", 0), make_reading(2, "new", 0)],
    )
    assert_same_rows(
        roster.resume_user_roster(spark, new_data_dir, out_dir),
        [("new", T0, roster_size + 1)],
    )


@pytest.mark.parametrize("job", UPSERT_JOBS)
def test_partial_day_loads_do_not_lose_rows(spark, tmp_path, job):
    rows = [
        make_reading(seq, "a", offset)
        for seq, offset in enumerate([-9, 0, 700, 900, DAY_MS - 1, DAY_MS + 50])
    ]
    for n_arrived in (2, 4, 6):
        data_dir = write_tables(tmp_path / str(n_arrived), light=rows[:n_arrived])
        assert_matches_sql(
            job(spark, data_dir, str(tmp_path / "out")), UPSERT_JOBS[job], data_dir
        )


@pytest.mark.parametrize("job", UPSERT_JOBS)
def test_incremental_loads_are_resumable_and_idempotent(spark, odd_dir, tmp_path, job):
    out_dir = tmp_path / "out"
    job(spark, odd_dir, str(out_dir), days_per_load=1, last_day=date(2024, 3, 4))
    with crash_at("v20240306000000"):
        job(spark, odd_dir, str(out_dir), days_per_load=2)
    assert max(path.name for path in out_dir.glob("*/v*")) == "v20240304000000"

    # Resuming does not need source data for days that are already loaded.
    remaining_feeds = {
        s: [r for r in load(odd_dir, s) if r.arrival_ms >= T0 + DAY_MS] for s in SENSORS
    }
    resumed_df = job(
        spark,
        write_tables(tmp_path / "rest", **remaining_feeds),
        str(out_dir),
        days_per_load=99,
    )
    assert_matches_sql(resumed_df, UPSERT_JOBS[job], odd_dir)
    assert_matches_sql(job(spark, odd_dir, str(out_dir)), UPSERT_JOBS[job], odd_dir)
