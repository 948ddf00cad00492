"""Generators for small input tables with many edge cases.

All data is synthetic, including the user IDs and the deliberately corrupted messages and saved
states. Gaps fall on and next to every threshold, and recordings span the minute, hour, day and
week boundaries at which the operators partition their data.
"""

import math
import random
from datetime import UTC, datetime, timedelta

from sensorloom.schemas import SENSORS
from tests import wire
from tests.tables import T0, make_reading

DAY_MS = 86_400_000
LABELLED_AT = datetime(2024, 4, 1, tzinfo=UTC)
# The last two sort in opposite orders in UTF-8 and UTF-16.
USERS = [
    "shared",
    "",
    " ",
    "Ann",
    "ann",
    "café",
    "café",
    "x" * 200,
    "～",
    "\U0001f4f1",
]
NON_FINITE_FLOATS = [math.nan, math.inf, -math.inf]
EDGE_CASE_FLOATS = [
    *NON_FINITE_FLOATS,
    -0.0,
    0.0,
    None,
    1e-45,
    -1e-7,
    25.0,
    -1234.5,
    21.474836,
]
TIME_STEPS = [
    0,
    1,
    50,
    51,
    499,
    500,
    501,
    1000,
    1001,
    4999,
    5000,
    5001,
    61_000,
    700_000,
    -300,
]
ARRIVAL_STEPS = [0, 0, 4, 5, 15, 999, 1000, 4999, 5000, 30_000, 30_001, 60_000]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    feeds = _feeds(rng)
    tables = {
        **feeds,
        "schema_versions": wire.SCHEMA_VERSIONS,
        "sensor_messages": _messages(rng),
        "legacy_readings": _generate_legacy_rows(rng, feeds),
        "state_changelog": _generate_saved_states(rng),
        "roster_changelog": _generate_saved_rosters(rng),
        "activity_labels": _generate_labels(rng, feeds["accelerometer"]),
    }
    # Add a fast periodic signal with two labels that conflict only where they overlap.
    tables["accelerometer"] += [
        make_reading(
            10**6 + n, "pacer", 100 * n, vals=[0.0, 9.8 + 3 * math.sin(1.2 * n), 0.0]
        )
        for n in range(80)
    ]
    tables["activity_labels"] += [
        (-1, "pacer", "s", T0, T0 + 4_000, "resting", LABELLED_AT),
        (-2, "pacer", "s", T0 + 2_000, T0 + 7_999, "walking", LABELLED_AT),
    ]
    return tables


def _generate_sensor_values(rng: random.Random, sensor: str) -> list | None:
    if rng.random() < 0.08:
        return rng.choice(
            [
                None,
                [],
                *([rng.choices(EDGE_CASE_FLOATS, k=k) for k in (1, 3, 3, 3, 70)]),
            ]
        )
    if sensor == "light":
        return [rng.choice([0.0, 9.99, 10.0, 999.0, 1000.0, 80_000.0, -1.0])]
    scale = rng.choice([0.05, 0.05, 2.0])
    return [rng.gauss(0, scale) for _ in range(3)]


def _generate_recording(rng: random.Random, index: int) -> list[tuple]:
    user = rng.choice(["shared"] * 6 + USERS + [None])
    session = rng.choice([None, "", f"s{index // 3}", f"s{index}", f"s{index}"])
    arrival = (
        T0
        + rng.choice([0, 1, 1, 2, 7, 23, 27]) * DAY_MS
        + rng.choice([0, 3_600_000])
        - 3_000
    )
    time = rng.choice(
        [arrival] * 5 + [arrival - 60_000, arrival + 60_000, -4_000, 2 * T0]
    )
    has_stuck_sensors = rng.random() < 0.25
    rows = []
    for _ in range(rng.choice([1, 2, 30, 150, 300])):
        step = rng.choice([5, 10, 20, 25, 40])
        time += rng.choice(TIME_STEPS) if rng.random() < 0.03 else step
        arrival += (
            rng.choice(ARRIVAL_STEPS)
            if rng.random() < 0.04
            else rng.choice([0, 2 * step])
        )
        if rng.random() < 0.002:
            user = rng.choice(USERS)
        for sensor in rng.sample(SENSORS, rng.choice([1, 1, 2])):
            is_stuck = has_stuck_sensors and sensor != "light" and rng.random() < 0.93
            vals = (
                [1.0, rng.choice([0.0, -0.0]), 2.0]
                if is_stuck
                else _generate_sensor_values(rng, sensor)
            )
            record = (
                (None, None, None) if rng.random() < 0.02 else (time, session, vals)
            )
            rows.append((sensor, user, *record, arrival))
            retry_arrival = arrival
            while rng.random() < (0.03 if retry_arrival == arrival else 0.5):
                retry_arrival += rng.choice([0, 40, 400_000, 600_000, 600_001, DAY_MS])
                rows.append((sensor, user, *record, retry_arrival))
    return rows


def _feeds(rng: random.Random) -> dict[str, list[tuple]]:
    rows = [row for index in range(40) for row in _generate_recording(rng, index)]
    rows += [("gyroscope", "shared", T0, "copies", [1.0, 2.0, 3.0], T0)] * 40
    rows += [("light", "only a tombstone", None, None, None, T0 + 9 * DAY_MS)]
    rows += [("light", "Ann", None, "kept session", [1.0], T0 + 30 * DAY_MS)]
    rows += [("linear_acceleration", "huge", T0, "s", [3.4e38, -2e19, 5e12], T0)]
    rng.shuffle(rows)
    return {
        sensor: [
            (7 * n - 99, *row[1:])
            for n, row in enumerate(r for r in rows if r[0] == sensor)
        ]
        for sensor in SENSORS
    }


def _encode_array_blocks(rng: random.Random, vals: list[float]) -> bytes:
    encoded = b""
    while vals:
        count = rng.randint(1, len(vals))
        if rng.random() < 0.4:
            encoded += wire.long(-count) + wire.long(rng.randint(-5, 500))
        else:
            encoded += wire.long(count)
        encoded += b"".join(map(wire.real, vals[:count]))
        vals = vals[count:]
    return encoded + rng.choice([b"\x00", b"\x00", b"\x80\x00"])


def _corrupt_message(rng: random.Random, message: bytes) -> bytes | None:
    offset = rng.randrange(len(message))
    return rng.choice(
        [
            None,
            b"",
            message[:offset],
            message + b"\x00",
            message[:offset] + bytes([rng.randrange(256)]) + message[offset + 1 :],
            message[:5] + b"\x80" * 9 + b"\x00",
            message[:5] + b"\x80" * 10 + b"\x00",
            message[:5] + b"\x82\x00a",
            message[:5] + wire.long(3) + b"\xed\xa0\x80",
            message[:5] + wire.long(-1),
            message[:5] + wire.long(1) + wire.long(2) + b"\xc0\x80\x00",
            message[:5]
            + b"\x02\x00"
            + wire.long(rng.choice([2**62, -(2**63)]))
            + b"\x00\x00",
            wire.encode_frame(rng.choice([wire.STATS_ID, 2**32 - 1])) + message[5:],
        ]
    )


def _messages(rng: random.Random) -> list[tuple]:
    arrived_at = datetime.fromtimestamp(T0 / 1000 - 20, UTC)
    offset = 65_000
    rows = []
    for _ in range(700):
        arrived_at += timedelta(
            microseconds=rng.choice([0, 400, 15_000, 999_999, 4_999_600])
        )
        offset += rng.choice([1, 1, 1, 2, 70_000])
        schema_id = rng.choice(wire.VALUE_SCHEMA_IDS)
        session = (
            wire.string(rng.choice(USERS))
            if schema_id != wire.SESSIONLESS_SCHEMA_ID
            else b""
        )
        time = wire.long(rng.choice([T0, 0, -1, 2**63 - 1, -(2**63)]))
        vals = [
            v
            for v in rng.choices(EDGE_CASE_FLOATS, k=rng.choice([0, 3, 3, 80]))
            if v is not None
        ]
        key_value = [
            wire.key(
                rng.choice(["shared"] * 9 + USERS), rng.choice(wire.KEY_SCHEMA_IDS)
            ),
            wire.encode_frame(
                schema_id, time, session, _encode_array_blocks(rng, vals)
            ),
        ]
        key_value = [
            _corrupt_message(rng, part) if rng.random() < 0.2 else part
            for part in key_value
        ]
        topic = rng.choice(["light"] * 5 + ["Light", "", "a/b=c"])
        rows += [
            (offset, topic, rng.choice([0, 0, 0, 1]), arrived_at, *key_value)
        ] * rng.choice([1, 1, 3])
    rng.shuffle(rows)
    return rows


def _generate_legacy_rows(
    rng: random.Random, feeds: dict[str, list[tuple]]
) -> list[tuple]:
    rows = []
    for seq in range(150):
        sensor = rng.choice(SENSORS)
        _, user, time, _, vals, _ = rng.choice(feeds[sensor])
        name = rng.choice(
            [sensor] * 5 + [sensor.upper(), f" {sensor}", "LİGHT", "", None]
        )
        rows.append((-seq, name, user, rng.choice([time, time, 5, 6, None]), vals))
    return rows


def _generate_saved_states(rng: random.Random) -> list[tuple]:
    invalid_seconds = [
        "",
        "012,50",
        "12.50",
        "012.50\n",
        "1234567890.00",
        "١٢٣.00",
        None,
    ]
    entries = []
    for user in [*USERS, "gone"]:
        count, elapsed, prev_ms = 1, 0, T0 - 60_000
        for _ in range(25):
            gap = rng.choice([-26, -5, 0, 15, 4999, 5000, 9000])
            prev_ms += gap
            count, elapsed = (
                (0, 0) if gap >= 5000 else (count + 1, elapsed + (gap + 5) // 10)
            )
            elapsed = max(0, elapsed + rng.choice([0, 0, 0, 0, 1, 2]))
            seconds = f"{elapsed // 100:03d}.{elapsed % 100:02d}"
            state = [count, seconds, "01:02:03:004", prev_ms, ""]
            if rng.random() < 0.15:
                field = rng.randrange(5)
                state[field] = rng.choice(
                    [[None, -1], invalid_seconds, [None], [None, -1], [None]][field]
                )
            entries += [(user, rng.choice([tuple(state)] * 12 + [None]))] * rng.choice(
                [1, 1, 1, 2]
            )
    entries += [
        ("gone", (2**63 - 1, "000.03", "x" * 70, 0, "\U0001f4f1")),
        ("Ann", None),
    ]
    entries += [("ann", (None,) * 5), ("shared", (7, "012.50", "", T0 + 1_234, "s"))]
    return [(n * 9_000 - 50_000, *entry) for n, entry in enumerate(entries)]


def _generate_saved_rosters(rng: random.Random) -> list[tuple]:
    rows, size = [(-5, (None, []))], 0
    for index in range(120):
        size = max(0, min(4, size + rng.choice([0, 0, 0, 0, 1, -1])))
        ids = rng.sample(USERS[len(USERS) - size :] * 2 + [None], 2 * size + 1)
        roster = rng.choice([(T0 + index, ids)] * 9 + [(None, ids), (T0, None), None])
        rows.append((index**6, roster))
    return [*rows, (2**50, (T0, ["gone", "Ann", None, "Ann", ""]))]


def _generate_labels(rng: random.Random, accelerometer: list[tuple]) -> list[tuple]:
    rows = []
    for label_id, (_, user, time, session, _, _) in enumerate(
        rng.sample(accelerometer, 90)
    ):
        start = (time or 0) // 2000 * 2000 + rng.choice([0, 0, 1, -1, -4_000_000])
        end = rng.choice(
            [None, start - 1, start + 1999, start + 2000, start + 9000, 2**62]
        )
        activity = rng.choice(
            ["walking", " Walking ", "walking", "resting", "", " ", None]
        )
        row = (label_id, user, session, start, end, activity, LABELLED_AT)
        rows += [row] * rng.choice([1, 2])
    return rows
