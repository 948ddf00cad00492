"""Arrow UDFs for the two parts of the wire format that column expressions cannot handle.

Spark has no function that returns a float's raw bits. Decoding an array requires a loop over any
number of blocks, and `from_avro` would accept payloads with trailing bytes. Each step below is
vectorized with NumPy across all messages in a batch.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_VARINT_BYTES = 10

_FLOAT_BYTES = 4


def float_bytes(values: Column) -> Column:
    """Pack each float in an array as four little-endian bytes, normalizing NaN to 0x7FC00000."""
    return F.arrow_udf(_pack_floats, "binary")(values)


def decode_reading(payload: Column, has_session: Column) -> Column:
    """Decode `payload` to a struct of time_ms, raw session bytes and vals, or null if malformed."""
    decode_udf = F.arrow_udf(
        _decode_payloads, "struct<time_ms: bigint, session: binary, vals: array<float>>"
    )
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on the result.
    return decode_udf.asNondeterministic()(payload, has_session)


class _PayloadCursors:
    """Tracks a read offset per payload. Reading past the end of a payload clears its `ok` flag."""

    def __init__(self, payloads: pa.Array):
        payloads = payloads.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = payloads.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(payloads) + 1, 8 * payloads.offset
        )
        self.data = np.frombuffer(data_buffer or b"", np.uint8)
        self.at = offsets[:-1].copy()
        self.end = offsets[1:]
        self.ok = np.ones(len(payloads), bool)

    def read_long(self, rows: np.ndarray) -> np.ndarray:
        """Read one zigzag varint from each payload indexed by `rows`."""
        zigzag = np.zeros(len(rows), np.uint64)
        pending = np.arange(len(rows))
        for shift in range(0, 7 * MAX_VARINT_BYTES, 7):
            self.ok[rows[pending]] &= self.at[rows[pending]] < self.end[rows[pending]]
            pending = pending[self.ok[rows[pending]]]
            byte = self.data[self.at[rows[pending]]]
            self.at[rows[pending]] += 1
            zigzag[pending] |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
            pending = pending[byte >= 0x80]
            if not len(pending):
                break
        self.ok[rows[pending]] = False
        return (zigzag >> np.uint64(1)).astype(np.int64) ^ -(
            zigzag & np.uint64(1)
        ).astype(np.int64)

    def read_items(
        self, rows: np.ndarray, counts: np.ndarray, item_bytes: int
    ) -> np.ndarray:
        """Advance past `counts` items and return their spans as (row, offset, size) columns."""
        starts = self.at[rows]
        self.ok[rows] &= (counts >= 0) & (
            counts <= (self.end[rows] - starts) // item_bytes
        )
        sizes = np.where(self.ok[rows], counts, 0) * item_bytes
        self.at[rows] += sizes
        return np.stack([rows, starts, sizes])

    def gather(self, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated span bytes in payload order, and each payload's offset."""
        rows, starts, sizes = spans[:, np.argsort(spans[0], kind="stable")]
        offset_deltas = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
        offsets = np.cumsum(np.bincount(rows + 1, sizes, len(self.ok) + 1)).astype(
            np.int32
        )
        return self.data[offset_deltas + np.arange(len(offset_deltas))], offsets


def _decode_payloads(payloads: pa.Array, has_session: pa.Array) -> pa.Array:
    cursors = _PayloadCursors(payloads)
    rows = np.arange(len(payloads))
    time_ms = cursors.read_long(rows)

    session_rows = rows[has_session.fill_null(False).to_numpy(zero_copy_only=False)]
    session_data, session_offsets = cursors.gather(
        cursors.read_items(session_rows, cursors.read_long(session_rows), 1)
    )

    blocks = [np.empty((3, 0), np.int64)]
    while len(rows):
        counts = cursors.read_long(rows)
        # A negative count is followed by the block size in bytes, which is read and discarded.
        cursors.read_long(rows[counts < 0])
        blocks.append(cursors.read_items(rows, np.abs(counts), _FLOAT_BYTES))
        rows = rows[cursors.ok[rows] & (counts != 0)]
    float_data, float_offsets = cursors.gather(np.hstack(blocks))

    return pa.StructArray.from_arrays(
        [
            pa.array(time_ms),
            _binary_array(session_offsets, session_data),
            pa.ListArray.from_arrays(
                float_offsets // _FLOAT_BYTES, float_data.view("<f4")
            ),
        ],
        names=["time_ms", "session", "vals"],
        mask=pa.array(~cursors.ok | (cursors.at != cursors.end)),
    )


def _pack_floats(arrays: pa.Array) -> pa.Array:
    floats = arrays.flatten().to_numpy(zero_copy_only=False).astype("<f4")
    floats[np.isnan(floats)] = np.nan
    sizes = arrays.value_lengths().fill_null(0).to_numpy() * _FLOAT_BYTES
    return _binary_array(np.append(0, np.cumsum(sizes)), floats)


def _binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
