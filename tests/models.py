"""Row-by-row Python reference implementations for results that plain SQL cannot express."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime, timedelta
from fractions import Fraction

import numpy as np
from pyspark.sql import Row

from tests import wire
from tests.tables import load, load_readings

_EPOCH = datetime.fromtimestamp(0, UTC)
_DECODED_ROW = Row(
    *"topic shard log_offset status user_id time_ms session_id vals arrival_ms".split()
)


def quantize_int32(value: float, scale: int) -> float:
    """Scale, round, clamp to the int32 range and scale back. Scaling uses float32 arithmetic."""
    with np.errstate(over="ignore"):
        scaled = float(np.float32(value) * np.float32(scale))
    rounded = (
        0
        if math.isnan(scaled)
        else math.floor(max(-(2**31), min(2**31 - 1, scaled + 0.5)))
    )
    return float(np.float32(rounded) / np.float32(scale))


def format_reading(value: float) -> str:
    quantized = quantize_int32(value, 10**8)
    return f"{'-' if quantized < 0 else ' '}{abs(quantized):09.6f}"


def format_unclamped_reading(value: float) -> str | None:
    if not math.isfinite(value):
        return None
    return ("-" if value < -5e-9 else " ") + f"{abs(value):,.6f}".zfill(9)


def format_seconds(value: float) -> str:
    return f"{quantize_int32(value, 100):06.2f}"


def format_rate(count: int, elapsed_cs: int) -> str:
    if elapsed_cs == 0:
        return "21474836.00" if count else "000.00"
    hundredths = math.floor(Fraction(10_000 * count, elapsed_cs) + Fraction(1, 2))
    return "-" * (hundredths < 0) + "{:03d}.{:02d}".format(
        *divmod(abs(hundredths), 100)
    )


def counters(
    rows: Iterable[Row], gap_ms: int = 5_000
) -> Iterator[tuple[Row, int, int]]:
    """Yield each row with its user's running count and elapsed centiseconds.

    `rows` must already be sorted. Rows with a null `user_id` or `time_ms` are skipped.
    """
    states = {}
    for row in rows:
        if row.user_id is not None and row.time_ms is not None:
            count, elapsed, prev_arrival_ms = states.get(
                row.user_id, (0, 0, row.arrival_ms)
            )
            gap = row.arrival_ms - prev_arrival_ms
            count, elapsed = (
                (0, 0) if gap >= gap_ms else (count + 1, elapsed + (gap + 5) // 10)
            )
            states[row.user_id] = count, elapsed, row.arrival_ms
            yield row, count, elapsed


def compute_float32_stats(rows: Iterable[Row]) -> Iterator[tuple]:
    states = {}
    for row, count, _ in counters(rows):
        elapsed_text, prev_arrival_ms = states.get(
            row.user_id, ("000.00", row.arrival_ms)
        )
        gap = np.float32(row.arrival_ms - prev_arrival_ms) / np.float32(1000)
        elapsed_text = (
            format_seconds(np.float32(elapsed_text) + gap) if count else "000.00"
        )
        states[row.user_id] = elapsed_text, row.arrival_ms
        with np.errstate(all="ignore"):
            rate = np.float32(count) / np.float32(elapsed_text)
        formatted = format_seconds(np.float32(elapsed_text)), format_seconds(rate)
        yield row.sensor, row.seq, row.user_id, count, *formatted


def load_decoded_messages(data_dir: str) -> list[Row]:
    """Return the deduplicated, decoded sensor messages in arrival order."""
    messages = set(load(data_dir, "sensor_messages"))
    return [
        _DECODED_ROW(
            m.topic,
            m.shard,
            m.log_offset,
            *wire.parse_message(m.msg_key, m.msg_value),
            (m.arrived_at - _EPOCH) // timedelta(milliseconds=1),
        )
        for m in sorted(
            messages, key=lambda m: (m.arrived_at, m.topic, m.shard, m.log_offset)
        )
    ]


def load_session_series(
    data_dir: str, sensor: str
) -> dict[tuple, list[tuple[int, np.ndarray]]]:
    """Return the time-ordered (timestamp, vector) samples for each user and session."""
    series = defaultdict(dict)
    for row in sorted(load_readings(data_dir, (sensor,)), key=lambda row: row.seq):
        vector = np.array(row.vals or [], dtype=float)
        if (
            None not in (row.user_id, row.time_ms)
            and len(vector) == 3
            and all(np.isfinite(vector))
        ):
            series[row.user_id, row.session_id].setdefault(row.time_ms, vector)
    return {key: sorted(samples.items()) for key, samples in series.items()}


def estimate_gravity(data_dir: str) -> Iterator[tuple]:
    for key, samples in load_session_series(data_dir, "accelerometer").items():
        prev_ms, estimate = -math.inf, None
        for time_ms, vector in samples:
            alpha = 800 / (800 + time_ms - prev_ms)
            estimate = (
                vector
                if time_ms - prev_ms >= 5000
                else alpha * estimate + (1 - alpha) * vector
            )
            prev_ms = time_ms
            yield *key, time_ms, *estimate.tolist(), math.dist(vector, estimate)


def windows(data_dir: str, sensor: str) -> dict[tuple, list[float]]:
    """Return the magnitudes in each two-second tumbling window with at least eight samples."""
    by_window = defaultdict(list)
    for key, samples in load_session_series(data_dir, sensor).items():
        for time_ms, vector in samples:
            by_window[*key, time_ms // 2000 * 2000].append(math.hypot(*vector))
    return {
        key: magnitudes for key, magnitudes in by_window.items() if len(magnitudes) >= 8
    }


def compute_window_labels(data_dir: str) -> dict[tuple, str | None]:
    """Map each accelerometer window to the activity its covering labels agree on, or None."""
    labels = load(data_dir, "activity_labels")
    window_labels = {}
    for user_id, session_id, start in windows(data_dir, "accelerometer"):
        activities = {
            (label.activity or "").strip(" ").lower()
            for label in labels
            if (label.user_id, label.session_id or "") == (user_id, session_id)
            and None not in (label.start_ms, label.end_ms)
            and label.start_ms <= start <= label.end_ms - 2000
        } - {""}
        window_labels[user_id, session_id, start] = (
            activities.pop() if len(activities) == 1 else None
        )
    return window_labels
