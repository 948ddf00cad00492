"""Read and write record bundles in the Zstandard seekable format on executors.

A bundle is a sequence of independent frames, each containing complete records. It ends with a seek
table of frame sizes and checksums, which standard Zstandard tools skip. An archive is a directory
with `bundles` and `index` subdirectories. The index is a Parquet table that maps each record to its
bundle, frame and offset within the decompressed frame.

The index is committed last and references only bundles from successful tasks. Bundles are
content-addressed, so task retries are idempotent. Executors access the directory through PyArrow.
"""

import struct
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.llm.arrays import lengths_to_offsets, chunk_slices, iter_runs
from sensorloom.llm.memory import memory_returned
from sensorloom.sources import files
from sensorloom.sources.datasets import Dataset

# `position` is relative to the decompressed bundle; `offset` is relative to the decompressed frame.
ADDRESS_SCHEMA = "bundle string, frame long, offset long, position long, length long"
_ADDRESS_COLUMNS = [column.split()[0] for column in ADDRESS_SCHEMA.split(",")]

# The magic numbers, descriptor flag and field layouts of the seekable format.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"
_HEADER_BYTES, _ENTRY_BYTES, _FOOTER_BYTES = map(
    struct.calcsize, (_HEADER, _ENTRY, _FOOTER)
)

_FRAMES_PER_READ = 16
_BATCH_BYTES = 4 << 20


class CorruptArchiveError(ValueError):
    """Raised when a bundle's contents do not match its seek table or record metadata."""


@dataclass(frozen=True)
class ArchiveLayout:
    """Frame and bundle rollover thresholds, and the compression level. Byte sizes are uncompressed."""

    frame_bytes: int = 128 << 10
    bundle_bytes: int = 1 << 30
    bundle_records: int = 250_000
    level: int = 3


@dataclass(frozen=True)
class Archive:
    """A directory containing bundles and their index."""

    spark: SparkSession
    location: str

    @classmethod
    def new(cls, spark: SparkSession, location: str) -> "Archive":
        """Return an archive for writing. Raise FileExistsError if a completed one already exists."""
        archive = cls(spark, location)
        if files.exists(spark, archive.index.location):
            raise FileExistsError(f"{location} already holds an archive")
        return archive

    @property
    def index(self) -> Dataset:
        """The table of record addresses."""
        return Dataset(self.location) / "index"

    @property
    def bundle_uri(self) -> str:
        """The PyArrow-compatible URI of the bundles directory."""
        uri = files.get_qualified_uri(
            self.spark, (Dataset(self.location) / "bundles").location
        )
        return uri.replace("s3a://", "s3://", 1)

    def read(
        self,
        addresses: DataFrame,
        decode: Callable[[pa.RecordBatch, list[bytes]], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Apply `decode` to the given index rows and their records, reading only the required frames."""
        uri = self.bundle_uri

        def read_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, directory = fs.FileSystem.from_uri(uri)
            for batch in batches:
                for bundle_slice in iter_runs(
                    batch["bundle"].to_numpy(zero_copy_only=False)
                ):
                    index_rows = batch[bundle_slice]
                    path = f"{directory}/{index_rows['bundle'][0]}"
                    with memory_returned(), filesystem.open_input_file(path) as file:
                        reader = BundleReader(file)
                        for chunk in chunk_slices(
                            index_rows["length"].to_numpy(), _BATCH_BYTES
                        ):
                            yield decode(
                                index_rows[chunk], reader.records(index_rows[chunk])
                            )

        frame_bucket = F.floor(F.col("frame") / _FRAMES_PER_READ)
        partitioned = addresses.repartition("bundle", frame_bucket)
        return partitioned.sortWithinPartitions("bundle", "position").mapInArrow(
            read_partition, schema
        )


def write_bundles(
    records: Iterable[tuple[object, bytes]],
    key_field: pa.Field,
    uri: str,
    suffix: str,
    layout: ArchiveLayout,
) -> Iterator[pa.RecordBatch]:
    """Write keyed records to new bundles within a task, yielding keys and `ADDRESS_SCHEMA` columns."""
    filesystem, directory = fs.FileSystem.from_uri(uri)
    records = iter(records)
    for first_record in records:
        filesystem.create_dir(directory)
        temp_path = f"{directory}/_{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as file:
            writer = BundleWriter(file, layout)
            writer.add(*first_record)
            while not writer.is_full and (record := next(records, None)):
                writer.add(*record)
            filename = writer.finish() + suffix
        if filesystem.get_file_info(f"{directory}/{filename}").is_file:
            filesystem.delete_file(temp_path)
        else:
            filesystem.move(temp_path, f"{directory}/{filename}")

        keys, *address_values = zip(*writer.addresses)
        columns = [
            pa.array(keys, key_field.type),
            pa.repeat(filename, len(keys)),
            *map(pa.array, address_values),
        ]
        yield pa.record_batch(columns, [key_field.name, *_ADDRESS_COLUMNS])


class BundleWriter:
    """Appends records to an open file, one frame at a time."""

    def __init__(self, file: pa.NativeFile, layout: ArchiveLayout):
        self.addresses: list[tuple] = []
        self._file, self._layout = file, layout
        self._compressor = zstandard.ZstdCompressor(level=layout.level)
        self._frame = bytearray()
        self._entries = []
        self._position = 0
        self._digest = xxhash.xxh3_128()

    @property
    def is_full(self) -> bool:
        """Whether the bundle has reached its byte or record limit."""
        layout = self._layout
        return (
            self._position >= layout.bundle_bytes
            or len(self.addresses) >= layout.bundle_records
        )

    def add(self, key: object, record: bytes) -> None:
        """Append a record, which must be non-empty. Records never span frames."""
        address = (
            key,
            len(self._entries),
            len(self._frame),
            self._position,
            len(record),
        )
        self.addresses.append(address)
        self._digest.update(f"{key},".encode())
        self._frame += record
        self._position += len(record)
        if len(self._frame) >= self._layout.frame_bytes:
            self._end_frame()

    def finish(self) -> str:
        """Flush the last frame, write the seek table and return a digest of the keys and records."""
        if self._frame:
            self._end_frame()
        footer = struct.pack(
            _FOOTER, len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        seek_table = b"".join(self._entries) + footer
        self._file.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )
        return self._digest.hexdigest()

    def _end_frame(self) -> None:
        compressed = self._compressor.compress(self._frame)
        self._file.write(compressed)
        self._digest.update(compressed)
        entry = struct.pack(
            _ENTRY, len(compressed), len(self._frame), _checksum(self._frame)
        )
        self._entries.append(entry)
        self._frame.clear()


class BundleReader:
    """Locates frames in an open bundle using its seek table, and validates each frame on read."""

    def __init__(self, file: pa.NativeFile):
        table_end = file.size() - _FOOTER_BYTES
        if table_end < _HEADER_BYTES:
            raise CorruptArchiveError("the bundle is too short for a seek table")
        n_frames, descriptor, magic = struct.unpack(
            _FOOTER, file.read_at(_FOOTER_BYTES, table_end)
        )
        table_bytes = n_frames * _ENTRY_BYTES
        if (descriptor, magic) != (
            _HAS_CHECKSUMS,
            _SEEKABLE_MAGIC,
        ) or table_bytes > table_end:
            raise CorruptArchiveError("the bundle does not end in a seek table")
        seek_table = file.read_at(table_bytes, table_end - table_bytes)
        self._entries = np.frombuffer(seek_table, "<u4").reshape(n_frames, 3)
        self._starts = lengths_to_offsets(self._entries[:, 0])
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def frame(self, frame_idx: int) -> bytes:
        """Return a decompressed frame after verifying its size and checksum."""
        compressed_size, size, checksum = self._entries[frame_idx].tolist()
        compressed = self._file.read_at(compressed_size, self._starts[frame_idx])
        try:
            content = self._decompressor.decompress(compressed)
        except zstandard.ZstdError as error:
            raise CorruptArchiveError(
                f"frame {frame_idx} cannot be decompressed"
            ) from error
        if (len(content), _checksum(content)) != (size, checksum):
            raise CorruptArchiveError(f"frame {frame_idx} does not match its checksum")
        return content

    def records(self, addresses: pa.RecordBatch) -> list[bytes]:
        """Read the records at `addresses`, decompressing a frame once for consecutive records in it."""
        starts = addresses["offset"].to_numpy()
        ends = starts + addresses["length"].to_numpy()
        frames = addresses["frame"].to_numpy()
        records = []
        for frame_slice in iter_runs(frames):
            content = self.frame(frames[frame_slice.start])
            records += [
                content[start:end]
                for start, end in zip(starts[frame_slice], ends[frame_slice])
            ]
        return records


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
