"""End-to-end service tests: configuration, batch rebuild and streaming flows."""

from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path
from threading import Thread

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from sensorloom import service
from sensorloom.config import MONITORS, ConfigError, ServiceConfig
from sensorloom.plans import activity, display, feeds, live, roster, stats
from sensorloom.plans.service import CONTROL_TOTALS_SQL, run_service_stream
from sensorloom.schemas import (
    FEED,
    INPUT_SCHEMAS,
    OUTPUT_SCHEMAS,
    SENSORS,
    build_schema,
)
from sensorloom.session import settings_applied
from sensorloom.sources import kafka
from sensorloom.sources.datasets import Dataset, DatasetError
from sensorloom.sources.inputs import get_input_dataset
from tests import models, wire
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.faults import crash_at, wait_until
from tests.tables import T0, write_stream_file, frame, load, make_reading, write_tables

EXAMPLES = Path(__file__).parents[1] / "examples"
SQL_BY_OUTPUT = {
    "linear_acceleration_rounded": display.ROUNDED_READINGS_SQL,
    "stats": stats.SESSION_STATS_SQL,
    "user_ids": roster.ROSTER_SNAPSHOTS_SQL,
}
CONNECTOR_SCHEMA = build_schema(
    key=BinaryType(),
    value=BinaryType(),
    topic=StringType(),
    partition=IntegerType(),
    offset=LongType(),
    timestamp=TimestampType(),
)


@pytest.fixture
def config(tmp_path):
    """Return a service config with an empty feed directory at tmp_path/<sensor> per sensor."""
    for sensor in SENSORS:
        (tmp_path / sensor).mkdir()
    return ServiceConfig(
        feeds={sensor: Dataset(str(tmp_path / sensor)) for sensor in SENSORS},
        outputs={
            name: Dataset(str(tmp_path / "out" / name)) for name in OUTPUT_SCHEMAS
        },
        state_dir=str(tmp_path / "state"),
    )


@pytest.fixture
def odd_config(config, odd_dir, tmp_path):
    for sensor in SENSORS:
        write_stream_file(tmp_path / sensor, load(odd_dir, sensor), FEED)
    return config


def test_example_configs_load():
    assert ServiceConfig.load(EXAMPLES / "files.toml").feeds["light"].format == "avro"
    assert all(
        map(kafka.is_topic, ServiceConfig.load(EXAMPLES / "kafka.toml").datasets)
    )


def test_rejects_invalid_configs(config):
    topic = Dataset("light", "kafka")
    overrides_by_error = {
        "feeds must be exactly": {"feeds": {"light": config.feeds["light"]}},
        "same location": {"monitors": {"first_seen": config.feeds["light"]}},
        "monitors must be among": {"monitors": {"weather": Dataset("w")}},
        "not to Kafka": {"monitors": {"first_seen": topic}},
        "need a registry": {"feeds": {**config.feeds, "light": topic}},
        "needs a model_dir": {"monitors": {"activities": Dataset("a")}},
        "must be positive": {"gap_ms": 0},
    }
    for message, overrides in overrides_by_error.items():
        with pytest.raises(ConfigError, match=message):
            replace(config, **overrides)


def test_rebuild_fails_on_missing_feed_before_writing(spark, config, tmp_path):
    bad_config = replace(
        config, feeds={**config.feeds, "light": Dataset(str(tmp_path / "nowhere"))}
    )
    with pytest.raises(DatasetError, match="nowhere does not exist"):
        service.rebuild(spark, bad_config)
    assert not (tmp_path / "out").exists()


def test_rebuild_after_crash_matches_reference_sql(spark, odd_config, odd_dir):
    with crash_at("stats/v1"):
        service.rebuild(spark, odd_config)
    output_dfs = service.rebuild(spark, odd_config)
    assert_matches_sql(output_dfs["all_sensors"], feeds.ALL_SENSORS_SQL, odd_dir)
    for name, statement in SQL_BY_OUTPUT.items():
        assert_matches_sql(output_dfs[name].drop("arrival_ms"), statement, odd_dir)


def caught_up(spark, config):
    live_service = service.LiveService(spark, config)
    live_service.catch_up()
    return {name: live_service.read(name) for name in OUTPUT_SCHEMAS}


@pytest.mark.parametrize("run", [service.rebuild, caught_up])
def test_feeds_and_outputs_support_mixed_file_formats(spark, config, run):
    def assign_formats(datasets):
        formats = zip(datasets, ("orc", "json", "avro", "parquet"), strict=True)
        return {name: replace(datasets[name], format=fmt) for name, fmt in formats}

    mixed_config = replace(
        config,
        feeds=assign_formats(config.feeds),
        outputs=assign_formats(config.outputs),
    )
    for index, feed in enumerate(mixed_config.feeds.values()):
        feed.append(frame(spark, [make_reading(1, "a", 100 * index)], FEED))
    totals_df = service.compute_control_totals(run(spark, mixed_config)).drop("day")
    assert_same_rows(
        totals_df, zip(OUTPUT_SCHEMAS, (4, 1, 4, 1), (12, 30, 10, 1), strict=True)
    )


def test_flow_stops_independently_and_catches_up_on_restart(spark, config, tmp_path):
    live_service = service.LiveService(spark, config)
    queries = {
        name: live_service.start(name, "100 milliseconds")
        for name in reversed(live_service.names)
    }

    def write_and_process(sensor, *rows):
        write_stream_file(tmp_path / sensor, list(rows), FEED)
        for name in live_service.names:
            if queries[name].isActive:
                queries[name].processAllAvailable()

    try:
        write_and_process("light", make_reading(1, "a", 0))
        queries["stats"].stop()
        write_and_process(
            "linear_acceleration", make_reading(1, "a", 500), make_reading(2, "b", 600)
        )
        assert [live_service.read(name).count() for name in OUTPUT_SCHEMAS] == [
            3,
            2,
            1,
            2,
        ]
        queries["stats"] = live_service.start("stats", "100 milliseconds")
        write_and_process("gyroscope", make_reading(1, "a", 750))
    finally:
        for query in queries.values():
            query.stop()

    stats_df = live_service.read("stats").filter("user_id = 'a'")
    expected = [
        ("light", "000.00"),
        ("linear_acceleration", "000.50"),
        ("gyroscope", "000.75"),
    ]
    assert_same_rows(stats_df.select("sensor", "time_sum_sec"), expected)


def test_replay_does_not_recount_roster_per_micro_batch(spark, tmp_path, monkeypatch):
    dataframe_cls = type(spark.range(0))
    counted_files = []
    original_count = dataframe_cls.count

    def count_spy(df):
        counted_files.extend(df.inputFiles())
        return original_count(df)

    monkeypatch.setattr(dataframe_cls, "count", count_spy)
    users = ["b", None, "", "b", "a", "c", None, "a", "d"]
    rows = [
        make_reading(seq, user_id, 1_000 * seq) for seq, user_id in enumerate(users)
    ]
    rows += [
        rows[0],
        make_reading(9, "e", 9_000, time_ms=None, session_id=None, vals=None),
    ]
    data_dir = write_tables(tmp_path / "in", light=rows)
    totals_df = run_service_stream(spark, data_dir, str(tmp_path))
    assert_matches_sql(totals_df, CONTROL_TOTALS_SQL, data_dir)
    snapshots_df = spark.read.parquet(str(tmp_path / "user_ids"))
    assert_matches_sql(
        snapshots_df.drop("batch"), roster.ROSTER_SNAPSHOTS_SQL, data_dir
    )
    assert_same_rows(snapshots_df.select("batch").distinct(), [(0,), (1,), (2,)])
    assert not [path for path in counted_files if "/state/members/" in path]


def test_failed_flow_is_restarted(spark, config, tmp_path, caplog):
    # A regular file at the output directory path makes the flow fail until it is removed.
    blocking_file = tmp_path / "out" / "stats"
    blocking_file.parent.mkdir()
    blocking_file.touch()
    write_stream_file(tmp_path / "light", [make_reading(1, "a", 0)], FEED)
    live_service = service.LiveService(spark, config)
    supervisor = Thread(
        target=live_service.serve, args=("1 second", ["all_sensors", "stats"], 1)
    )
    supervisor.start()
    try:
        wait_until(lambda: "resuming the flow stats" in caplog.text)
        blocking_file.unlink()
        write_stream_file(tmp_path / "light", [make_reading(2, "a", 10)], FEED)
        wait_until(lambda: live_service.read("stats").count() == 2)
    finally:
        while supervisor.is_alive():
            for query in spark.streams.active:
                query.stop()
            supervisor.join(0.2)
    assert_same_rows(
        live_service.read("stats").select("seq", "record_count"), [(1, 1), (2, 2)]
    )


def test_live_service_migrates_state_and_writes_all_monitors(
    spark, odd_config, odd_dir, tmp_path
):
    activity.train_activity_classifier(spark, odd_dir, str(tmp_path / "training"))
    config = replace(
        odd_config,
        monitors={name: Dataset(str(tmp_path / "out" / name)) for name in MONITORS},
        model_dir=str(tmp_path / "training" / "model"),
        state_changelog=get_input_dataset(odd_dir, "state_changelog"),
        roster_changelog=get_input_dataset(odd_dir, "roster_changelog"),
        disorder_ms=0,
    )
    live_service = service.LiveService(spark, config)
    live_service.catch_up()

    assert_matches_sql(
        live_service.read("stats").drop("arrival_ms"), live.MIGRATED_STATS_SQL, odd_dir
    )
    statements = {
        "user_ids": live.MIGRATED_ROSTER_SQL,
        "clean_readings": live.DEDUPLICATED_READINGS_SQL,
        "closed_bursts": live.CLOSED_BURSTS_SQL,
        "feed_rates": live.FEED_RATES_SQL,
        "first_seen": live.FIRST_SEEN_SQL,
        "motion_pairs": live.MOTION_PAIRS_SQL,
        "motion_windows": live.MOTION_WINDOWS_SQL,
    }
    for name, statement in statements.items():
        assert_matches_sql(live_service.read(name), statement, odd_dir)
    assert live_service.read("activities").count() == len(
        models.windows(odd_dir, "accelerometer")
    )
    assert live_service.read("latest_stats").filter("user_id = 'gone'").count() == 1
    lags = [
        row.arrival_ms - row.time_ms
        for row in live_service.read("mistimed_readings").collect()
    ]
    assert min(map(abs, lags)) > 60_000


def test_live_service_reads_and_writes_kafka_topics(
    spark, config, tmp_path, monkeypatch
):
    # Fake the broker with directories and lists, so only the Kafka connector is not exercised.
    sent = {name: [] for name in OUTPUT_SCHEMAS}
    source_root = Dataset(str(tmp_path))
    monkeypatch.setattr(
        kafka,
        "subscribe",
        lambda s, t: (source_root / t.location).read_stream(s, CONNECTOR_SCHEMA),
    )

    def fake_produce(messages, topic):
        """Record messages and write them to the topic directory, timestamped one second apart."""
        topic_log = sent.setdefault(topic.location, [])
        for key, value in (
            messages if isinstance(messages, list) else collect_rows(messages)
        ):
            timestamp = datetime.fromtimestamp(T0 // 1000 + len(topic_log), UTC)
            record = key, value, topic.location, 0, len(topic_log), timestamp
            write_stream_file(tmp_path / topic.location, [record], CONNECTOR_SCHEMA)
            topic_log.append((key, value))

    monkeypatch.setattr(kafka, "produce", fake_produce)
    (tmp_path / "all_sensors").mkdir()

    # The third value's schema ID is not registered yet; the gyroscope reading has a null element.
    values = [wire.value(T0, "s", [1.5]), wire.value(T0 + 7, "s", [-2.0]), None, None]
    values[2] = wire.encode_frame(999) + values[0][5:]
    key, topic = wire.key("a"), "linear_acceleration"
    fake_produce([(key, value) for value in values], Dataset(topic))
    write_stream_file(
        tmp_path / "registry", wire.SCHEMA_VERSIONS, INPUT_SCHEMAS["schema_versions"]
    )
    write_stream_file(
        tmp_path / "gyroscope", [make_reading(1, None, 0, vals=[None])], FEED
    )
    kafka_config = replace(
        config,
        feeds={**config.feeds, topic: Dataset(topic, "kafka")},
        outputs={name: Dataset(name, "kafka") for name in OUTPUT_SCHEMAS},
        registry=source_root / "registry",
    )
    live_service = service.LiveService(spark, kafka_config)
    live_service.catch_up()

    def encode_stats(count, *fields):
        return wire.encode_frame(
            wire.STATS_ID, wire.long(count), *map(wire.string, (*fields, "s"))
        )

    assert sent["all_sensors"] == [(key, values[0]), (key, values[1]), (key, None)]
    assert sent["stats"] == [
        (key, encode_stats(1, "12:00:00:000", "000.00", "21474836.00")),
        (key, encode_stats(2, "12:00:00:007", "001.00", "002.00")),
    ]
    rounded_values = [
        value and value[-11:-1] for _, value in sent["linear_acceleration_rounded"]
    ]
    assert rounded_values == [b" 01.500000", b"-02.000000", None]
    roster_value = wire.encode_frame(
        wire.ROSTER_VALUE_ID, wire.long(T0), wire.array(["a"], wire.string)
    )
    assert sent["user_ids"] == [
        (wire.encode_frame(wire.ROSTER_KEY_ID, wire.long(0)), roster_value)
    ]
    assert_same_rows(live_service.dead_letters().select("msg_value"), [(values[2],)])
    assert (
        spark.read.parquet(str(tmp_path / "state/unencodable/all_sensors")).count() == 1
    )

    write_stream_file(
        tmp_path / "registry",
        [(999, "sensor-value", 4, "{}")],
        INPUT_SCHEMAS["schema_versions"],
    )
    fake_produce([(wire.key("other producer"), values[0])], Dataset("all_sensors"))
    assert live_service.redrive() == 1 and live_service.dead_letters().isEmpty()
    live_service.catch_up()
    assert {key for key, _ in sent["stats"][2:]} == {key, wire.key("other producer")}
    assert [len(sent[name]) for name in OUTPUT_SCHEMAS] == [5, 4, 4, 2]


def test_topic_sink_partitions_by_key_and_spreads_null_keys(spark, monkeypatch):
    def count_tasks_per_key(df, _):
        key_partitions_df = df.select("key", F.spark_partition_id()).distinct()
        tasks_per_key.update(collect_rows(key_partitions_df.groupBy("key").count()))

    tasks_per_key = {}
    monkeypatch.setattr(kafka, "produce", count_tasks_per_key)
    df = spark.range(999).selectExpr(
        "id", "IF(id % 2 = 0, 'a', NULL) msg_key", "id msg_value"
    )
    with settings_applied(spark, {"spark.sql.adaptive.enabled": "false"}):
        kafka.TopicSink(Dataset("topic", "kafka"), lambda df: df, ["id"]).append(df, 0)
    assert tasks_per_key == {"a": 1, None: 8}
