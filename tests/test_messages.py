"""Tests for decoding and publishing broker messages against a byte-level reference model."""

import re
from collections import Counter, defaultdict

import pytest

from sensorloom.functions import frames
from sensorloom.operators import messages as operators
from sensorloom.plans import live, messages, roster
from sensorloom.session import settings_applied
from sensorloom.sources.datasets import Dataset
from sensorloom.sources.inputs import read_registry
from sensorloom.sources.registry import RegistryError
from tests import models, wire
from tests.compare import assert_same_rows, run_sql
from tests.faults import crash_at
from tests.tables import (
    evaluate_column_function,
    load,
    load_readings,
    generate_float32_samples,
)

VALID_STATUSES = ("ok", "tombstone")


@pytest.fixture(params=["sample_dir", "odd_dir"])
def filled_dir(request):
    return request.getfixturevalue(request.param)


def fits(row):
    return row.time_ms is None or (row.vals is not None and None not in row.vals)


def load_malformed_messages(data_dir):
    return [
        (m.topic, m.shard, m.log_offset, m.msg_key, m.msg_value, status)
        for m in set(load(data_dir, "sensor_messages"))
        if (status := wire.parse_message(m.msg_key, m.msg_value)[0])
        not in VALID_STATUSES
    ]


def read_raw_columns(spark, path):
    columns = "topic", "shard", "log_offset", "msg_key", "msg_value", "status"
    return spark.read.parquet(str(path)).select(*columns)


def test_encode_long_uses_shortest_varint(spark):
    powers = [sign * 2**bits for bits in range(63) for sign in (1, -1)]
    values = [power + delta for power in powers for delta in (-1, 0, 1)]
    values += [2**63 - 1, -(2**63)]
    assert evaluate_column_function(spark, frames.encode_long, "long", values) == list(
        map(wire.long, values)
    )
    assert evaluate_column_function(spark, frames.encode_long, "long", [None]) == [None]


def test_encode_floats_preserves_bit_patterns(spark):
    values = generate_float32_samples()
    arrays = [
        [],
        values,
        *(values[i : i + 3] for i in range(0, len(values), 3)),
        values[:1],
    ]
    expected = [wire.array(items, wire.real) for items in arrays]
    assert (
        evaluate_column_function(spark, frames.encode_floats, "array<float>", arrays)
        == expected
    )


def test_encodes_and_decodes_variable_length_keys(spark):
    ids = ["x" * length for length in (0, 1, 63, 64, 65, 8191, 8192)] + [
        "\U0001f4f1" * 16
    ]
    assert (
        evaluate_column_function(
            spark, frames.decode_string_frame, "binary", map(wire.key, ids)
        )
        == ids
    )
    assert evaluate_column_function(spark, frames.encode_string, "string", ids) == list(
        map(wire.string, ids)
    )


def test_ingest_decodes_each_message_once(spark, data_dir):
    assert_same_rows(
        messages.ingest_messages(spark, data_dir),
        models.load_decoded_messages(data_dir),
    )


def test_ingest_does_not_depend_on_arrow_batch_size(spark, odd_dir):
    with settings_applied(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert_same_rows(
            messages.ingest_messages(spark, odd_dir),
            models.load_decoded_messages(odd_dir),
        )


def test_ingest_quarantines_raw_bytes_and_is_idempotent(spark, odd_dir, tmp_path):
    first_run_df = messages.ingest_messages(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        messages.ingest_messages(spark, odd_dir, str(tmp_path)), first_run_df
    )
    assert {row[-1] for row in load_malformed_messages(odd_dir)} == {
        "bad_key",
        "bad_value",
    }
    quarantine_dir = tmp_path / "messages" / "v2" / "outcome=quarantine"
    assert_same_rows(
        read_raw_columns(spark, quarantine_dir), load_malformed_messages(odd_dir)
    )


def test_ingest_scans_input_once(spark, odd_dir, monkeypatch, capsys):
    original_append = Dataset.append

    def explain_and_append(dataset, rows, partition_by=()):
        rows.explain()
        original_append(dataset, rows, partition_by)

    monkeypatch.setattr(Dataset, "append", explain_and_append)
    messages.ingest_messages(spark, odd_dir)
    plans = capsys.readouterr().out
    assert plans.count("ArrowEvalPython") == plans.count("FileScan") == 1
    assert not re.search(r"hashpartitioning\([^)]*msg_", plans)


def test_malformed_messages_are_reported_by_cause(spark, data_dir):
    positions_by_group = defaultdict(list)
    for m in set(load(data_dir, "sensor_messages")):
        status = wire.parse_message(m.msg_key, m.msg_value)[0]
        if status not in VALID_STATUSES:
            is_key = status == "bad_key"
            payload, schema_ids = (
                (m.msg_key, wire.KEY_SCHEMA_IDS)
                if is_key
                else (m.msg_value, wire.VALUE_SCHEMA_IDS)
            )
            cause = (
                "malformed"
                if int.from_bytes(payload[:5]) in schema_ids
                else "wrong_schema"
            )
            if len(payload) < 5 or payload[0]:
                cause = "unframed"
            positions_by_group[m.arrived_at.date(), m.topic, status, cause].append(
                (m.log_offset, m.shard)
            )
    expected = [
        (*group, len(positions), *min(positions)[::-1])
        for group, positions in positions_by_group.items()
    ]
    assert_same_rows(messages.damaged_message_report(spark, data_dir), expected)


def test_stream_ingest_splits_valid_and_malformed_messages_after_crash(
    spark, filled_dir, tmp_path
):
    valid_rows = [
        m[:3] + m[4:]
        for m in models.load_decoded_messages(filled_dir)
        if m.status in VALID_STATUSES
    ]
    with crash_at("readings/batch=1"):
        live.stream_ingest_messages(spark, filled_dir, str(tmp_path))
    assert_same_rows(
        live.stream_ingest_messages(spark, filled_dir, str(tmp_path)), valid_rows
    )
    assert_same_rows(
        read_raw_columns(spark, tmp_path / "dead_letters"),
        load_malformed_messages(filled_dir),
    )


def expected_message_counters(data_dir):
    return [
        (*m[:3], m.user_id, m.time_ms, m.session_id, count, elapsed)
        for m, count, elapsed in models.counters(models.load_decoded_messages(data_dir))
    ]


def test_stream_computes_counters_from_raw_messages(spark, data_dir):
    assert_same_rows(
        live.stream_messages_to_stats(spark, data_dir),
        expected_message_counters(data_dir),
    )


def test_stream_counters_recover_from_crash_and_write_dead_letters(
    spark, odd_dir, tmp_path
):
    with crash_at("stats/batch=1"):
        live.stream_messages_to_stats(spark, odd_dir, str(tmp_path))
    counters_df = live.stream_messages_to_stats(spark, odd_dir, str(tmp_path))
    assert_same_rows(counters_df, expected_message_counters(odd_dir))
    assert_same_rows(
        read_raw_columns(spark, tmp_path / "dead_letters"),
        load_malformed_messages(odd_dir),
    )


def test_decode_user_keys(spark, data_dir):
    key_counts = Counter(m.msg_key for m in set(load(data_dir, "sensor_messages")))
    expected = [
        (
            key.hex().upper(),
            int.from_bytes(key[1:5]) if len(key) >= 5 and key[0] == 0 else None,
            wire.parse_key(key),
            n_messages,
        )
        for key, n_messages in key_counts.items()
        if key is not None
    ]
    assert_same_rows(messages.decode_user_keys(spark, data_dir), expected)


def test_published_readings(spark, filled_dir, tmp_path):
    readings = load_readings(filled_dir)
    expected = [
        (
            r.sensor,
            r.seq,
            wire.key(r.user_id),
            wire.value(r.time_ms, r.session_id, r.vals),
        )
        for r in filter(fits, readings)
    ]
    assert_same_rows(
        messages.publish_sensor_messages(spark, filled_dir, str(tmp_path)), expected
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine" / "v1"))
    assert_same_rows(quarantine_df, [row for row in readings if not fits(row)])


def test_published_readings_round_trip(spark, odd_dir):
    published_df = messages.publish_sensor_messages(spark, odd_dir)
    messages_df = published_df.selectExpr("*", "timestamp_millis(0) AS arrived_at")
    decoded_df = operators.decode(messages_df, read_registry(spark, odd_dir)).filter(
        "status = 'ok'"
    )
    expected = [
        r[:-1] for r in load_readings(odd_dir) if fits(r) and r.time_ms is not None
    ]
    columns = "sensor", "seq", "user_id", "time_ms", "session_id", "vals"
    assert_same_rows(decoded_df.select(*columns), expected)


def test_published_rounded_readings(spark, filled_dir, tmp_path):
    def encode_value(row):
        encoded_vals = wire.array(
            [models.format_reading(v) for v in row.vals], wire.string
        )
        fields = wire.long(row.time_ms), wire.string(row.session_id), encoded_vals
        return wire.encode_frame(wire.ROUNDED_ID, *fields)

    readings = load_readings(filled_dir, ("linear_acceleration",))
    expected = [
        (
            row.seq,
            wire.key(row.user_id),
            None if row.time_ms is None else encode_value(row),
        )
        for row in filter(fits, readings)
    ]
    assert_same_rows(
        messages.publish_rounded_messages(spark, filled_dir, str(tmp_path)), expected
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine" / "v1"))
    assert_same_rows(quarantine_df, [row for row in readings if not fits(row)])


def test_published_stats(spark, filled_dir, tmp_path):
    expected, invalid_entries = [], []
    for entry_id, user_id, state in load(filled_dir, "state_changelog"):
        if state is None:
            expected.append((entry_id, None, wire.key(user_id), None))
            continue
        count, seconds, clock, prev_ms, session_id = fields = list(state.values())
        if None in fields or min(count, prev_ms) < 0:
            invalid_entries.append((entry_id,))
        elif not re.fullmatch(r"[0-9]{3,9}\.[0-9]{2}", seconds):
            invalid_entries.append((entry_id,))
        else:
            rate = models.format_rate(count, int(seconds.replace(".", "")))
            encoded_strings = map(wire.string, (clock, seconds, rate, session_id))
            value = wire.encode_frame(wire.STATS_ID, wire.long(count), *encoded_strings)
            expected.append((entry_id, rate, wire.key(user_id), value))
    assert_same_rows(
        messages.publish_stats_messages(spark, filled_dir, str(tmp_path)), expected
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine" / "v1"))
    assert_same_rows(quarantine_df.select("entry_id"), invalid_entries)


def test_published_rosters(spark, filled_dir):
    def encode_value(time_ms, ids):
        return wire.encode_frame(
            wire.ROSTER_VALUE_ID, wire.long(time_ms), wire.array(ids, wire.string)
        )

    key = wire.encode_frame(wire.ROSTER_KEY_ID, wire.long(0))
    expected = [
        (entry_id, key, encode_value(ms, ids))
        for entry_id, ms, ids, _, _ in run_sql(roster.ROSTER_CHANGES_SQL, filled_dir)[1]
    ]
    assert_same_rows(messages.publish_roster_messages(spark, filled_dir), expected)


@pytest.mark.parametrize(
    "job",
    [
        messages.publish_sensor_messages,
        messages.publish_rounded_messages,
        messages.publish_stats_messages,
        messages.publish_roster_messages,
    ],
)
def test_missing_registry_subject_raises_before_any_write(
    spark, empty_dir, tmp_path, job
):
    with pytest.raises(RegistryError, match="has no subject"):
        job(spark, empty_dir, str(tmp_path))
    assert list(tmp_path.iterdir()) == []
