"""Pure-Python reference implementation of the wire format, used to test the Spark expressions."""

import io
import math
import struct
from collections.abc import Callable, Collection

KEY_SCHEMA_IDS = (1, 200)
SESSIONLESS_SCHEMA_ID = 2
VALUE_SCHEMA_IDS = (SESSIONLESS_SCHEMA_ID, 7, 391)
ROUNDED_ID = 9
STATS_ID = 11
ROSTER_KEY_ID = 4
ROSTER_VALUE_ID = 140

SCHEMA_VERSIONS = [
    (schema_id, subject, version_no, "{}")
    for subject, schema_ids in {
        "sensor-key": KEY_SCHEMA_IDS,
        "sensor-value": VALUE_SCHEMA_IDS,
        "rounded-value": [ROUNDED_ID],
        "stats-value": [STATS_ID],
        "roster-key": [ROSTER_KEY_ID],
        "roster-value": [5, ROSTER_VALUE_ID],
    }.items()
    for version_no, schema_id in enumerate(schema_ids, 1)
]


def long(value: int) -> bytes:
    zigzag = (value << 1) ^ (value >> 63)
    encoded = b""
    while zigzag > 0x7F:
        zigzag, encoded = zigzag >> 7, encoded + bytes([zigzag & 0x7F | 0x80])
    return encoded + bytes([zigzag])


def string(text: str) -> bytes:
    return long(len(text.encode())) + text.encode()


def real(value: float) -> bytes:
    return (
        struct.pack("<I", 0x7FC00000) if math.isnan(value) else struct.pack("<f", value)
    )


def array(items: list, encode_item: Callable) -> bytes:
    return (
        (long(len(items)) if items else b"")
        + b"".join(map(encode_item, items))
        + long(0)
    )


def encode_frame(schema_id: int, *fields: bytes) -> bytes:
    return b"\x00" + schema_id.to_bytes(4, "big") + b"".join(fields)


def key(user_id: str | None, schema_id: int = KEY_SCHEMA_IDS[-1]) -> bytes | None:
    return None if user_id is None else encode_frame(schema_id, string(user_id))


def value(time_ms: int | None, session_id: str, vals: list[float]) -> bytes | None:
    if time_ms is None:
        return None
    return encode_frame(
        VALUE_SCHEMA_IDS[-1], long(time_ms), string(session_id), array(vals, real)
    )


class _Reader(io.BytesIO):
    def exactly(self, size: int) -> bytes:
        if not 0 <= size <= len(self.getvalue()) - self.tell():
            raise ValueError("cut off")
        return self.read(size)

    def header(self, allowed_schema_ids: Collection[int]) -> int:
        schema_id = int.from_bytes(self.exactly(5), "big")
        if schema_id not in allowed_schema_ids:
            raise ValueError("wrong header")
        return schema_id

    def long(self) -> int:
        zigzag = 0
        for shift in range(0, 70, 7):
            byte = self.exactly(1)[0]
            zigzag = (zigzag | (byte & 0x7F) << shift) % 2**64
            if byte < 0x80:
                return zigzag >> 1 ^ -(zigzag & 1)
        raise ValueError("endless number")

    def string(self) -> str:
        return self.exactly(self.long()).decode()


def parse_key(message: bytes) -> str | None:
    """Decode a key frame into a user ID, or return None if the frame is invalid."""
    reader = _Reader(message)
    try:
        reader.header(KEY_SCHEMA_IDS)
        user_id = reader.string()
    except ValueError:
        return None
    return None if reader.read() else user_id


def parse_value(message: bytes) -> tuple | None:
    """Decode a value frame into (time_ms, session_id, vals), or return None if it is invalid."""
    reader, vals = _Reader(message), []
    try:
        has_session = reader.header(VALUE_SCHEMA_IDS) != SESSIONLESS_SCHEMA_ID
        time_ms = reader.long()
        session_id = reader.string() if has_session else ""
        while count := reader.long():
            if count < 0:
                reader.long()
            vals += [
                v for (v,) in struct.iter_unpack("<f", reader.exactly(4 * abs(count)))
            ]
    except ValueError:
        return None
    return None if reader.read() else (time_ms, session_id, vals)


def parse_message(msg_key: bytes | None, msg_value: bytes | None) -> tuple:
    """Decode a message into (status, user_id, time_ms, session_id, vals)."""
    user_id = None if msg_key is None else parse_key(msg_key)
    if msg_key is not None and user_id is None:
        return "bad_key", None, None, None, None
    if msg_value is None:
        return "tombstone", user_id, None, None, None
    record = parse_value(msg_value)
    return (
        ("ok", user_id, *record) if record else ("bad_value", user_id, None, None, None)
    )
