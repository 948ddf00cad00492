"""Stream ingestion: deduplicate messages and readings, and dead-letter malformed messages."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from sensorloom.functions.times import MINUTE_MS, floor_div
from sensorloom.operators import messages
from sensorloom.operators.feeds import filter_keyed_records
from sensorloom.operators.repeats import IS_UNIQUE, with_unique_flag
from sensorloom.schemas import (
    DEAD_LETTERS,
    DECODED_MESSAGES,
    LOG_POSITION,
    READINGS,
    SERIES_KEYS,
    build_schema,
)
from sensorloom.session import cached, checkpoint_frame
from sensorloom.sources import files
from sensorloom.sources.datasets import Dataset
from sensorloom.sources.registry import Registry
from sensorloom.sources.tables import AppendTable, KeyedTable, get_max_dir_number
from sensorloom.streaming.flows import BatchHandler
from sensorloom.streaming.watermarks import (
    LateRowFilter,
    milliseconds,
    window_start_ms,
    with_event_time,
)

# Sort order for counting decoded messages. arrival_ms is arrived_at truncated to milliseconds.
MESSAGE_ORDER = ("arrival_ms", "arrived_at", *LOG_POSITION)

DEDUP_HORIZON_MS = 10 * MINUTE_MS
_DEDUP_KEYS = ("time_ms", "sensor", *SERIES_KEYS)

# Seen offsets are tracked per topic partition, in blocks the size of a Spark bitmap.
_OFFSETS_PER_BLOCK = 32_768
_BLOCK_KEYS = ["block", "topic", "shard"]
_SEEN_OFFSETS_SCHEMA = build_schema(
    block=LongType(), topic=StringType(), shard=LongType(), bits=BinaryType()
)


class MessageTables:
    """The output and state tables of a message stream, stored under one directory.

    typed: valid, decoded messages.
    set_aside: the dead-letter table of messages that failed to decode, with raw bytes and status.
    seen: one bit per offset, so first deliveries and duplicates are recognized however late.
    """

    def __init__(self, base_dir: Dataset):
        self.typed = AppendTable(base_dir / "readings", DECODED_MESSAGES)
        self.set_aside = AppendTable(base_dir / "dead_letters", DEAD_LETTERS)
        self.seen = KeyedTable(
            base_dir / "seen_offsets", _SEEN_OFFSETS_SCHEMA, _BLOCK_KEYS
        )

    def dead_letters(self, spark: SparkSession) -> DataFrame:
        """Return the dead letters that `redrive` has not yet recovered."""
        recovered_df = self.typed.read(spark, before=0)
        return self.set_aside.read(spark).join(
            recovered_df, list(LOG_POSITION), "left_anti"
        )

    def redrive(self, spark: SparkSession, registry: Dataset) -> int:
        """Retry decoding dead letters with the current registry and return the number recovered.

        Recovered messages are appended to the typed table as one batch with a negative id, which a
        stream never uses. The same write resolves their dead letters, so retries are idempotent.
        """
        decoded_df = messages.decode(
            self.dead_letters(spark), Registry.read(spark, registry)
        )
        recovered_df = checkpoint_frame(
            decoded_df.filter(messages.is_valid_message()).select(
                DECODED_MESSAGES.names
            )
        )
        if n_recovered := recovered_df.count():
            n_redrives = get_max_dir_number(spark, self.typed.dataset, "batch=-") or 0
            self.typed.batch(-1 - n_redrives).create(recovered_df)
        return n_recovered

    def routes(self, spark: SparkSession) -> DataFrame:
        """Return every message with its route: 'live' or 'redriven' if decoded, else 'dead'."""
        route = F.when(F.col("batch") < 0, "redriven").otherwise("live")
        decoded_df = self.typed.read_numbered(spark).withColumn("route", route)
        dead_letter_cols = {
            "route": F.lit("dead"),
            "arrival_ms": F.unix_millis("arrived_at"),
        }
        dead_letter_df = self.dead_letters(spark).withColumns(dead_letter_cols)
        combined_df = decoded_df.unionByName(dead_letter_df, allowMissingColumns=True)
        return combined_df.select(*LOG_POSITION, "route", *messages.DECODED_COLUMNS)


class MessageIngestor:
    """A micro-batch handler that decodes raw messages exactly once per log position.

    Valid messages go to `valid_handler`, which appends to the typed table by default. The
    `registry` table is reloaded for every batch, so new schema versions need no restart.
    """

    def __init__(
        self,
        registry: Dataset,
        tables: MessageTables,
        valid_handler: BatchHandler | None = None,
    ):
        self._registry = registry
        self._handle_intact = valid_handler or tables.typed.append
        self._seen = tables.seen
        self._dead_letters = tables.set_aside

    def __call__(self, raw_df: DataFrame, batch_id: int) -> None:
        offset, bit = F.col("log_offset"), F.col("bit")
        indexed_df = raw_df.withColumns(
            {
                "block": floor_div(offset, _OFFSETS_PER_BLOCK),
                "bit": F.pmod(offset, _OFFSETS_PER_BLOCK),
            }
        )
        batch_bitmaps = indexed_df.groupBy(_BLOCK_KEYS).agg(
            F.bitmap_construct_agg(bit).alias("bits")
        )
        stored_bitmaps = self._seen.lookup(indexed_df, batch_id)
        byte = F.conv(
            F.hex(F.substr("bits", F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10
        )
        is_new = F.zeroifnull(F.bit_get(byte.cast("int"), (bit % 8).cast("int"))) == 0
        new_messages = messages.deduplicate_by_offset(
            indexed_df.join(stored_bitmaps, _BLOCK_KEYS, "left").filter(is_new)[
                raw_df.columns
            ]
        )
        self._route(new_messages, batch_id)

        affected_bitmaps = stored_bitmaps.join(
            batch_bitmaps, _BLOCK_KEYS, "left_semi"
        ).unionByName(batch_bitmaps)
        merged_bitmaps = affected_bitmaps.groupBy(_BLOCK_KEYS).agg(
            F.bitmap_or_agg("bits").alias("bits")
        )
        self._seen.upsert(merged_bitmaps, batch_id)

    def _route(self, new_messages: DataFrame, batch_id: int) -> None:
        spark = new_messages.sparkSession
        dead_letter_dir = self._dead_letters.batch(batch_id)
        with cached(
            messages.decode(new_messages, Registry.read(spark, self._registry))
        ) as decoded_df:
            valid_df = decoded_df.filter(messages.is_valid_message())
            if files.exists(spark, dead_letter_dir.location):
                # Exclude an earlier attempt's dead letters, even if the registry now has their schema.
                dead_letter_df = dead_letter_dir.read(spark, DEAD_LETTERS)
                valid_df = valid_df.join(
                    dead_letter_df, list(LOG_POSITION), "left_anti"
                )
            self._dead_letters.append(
                decoded_df.filter(~messages.is_valid_message()), batch_id
            )
            self._handle_intact(valid_df, batch_id)


class DedupPrefilter(LateRowFilter):
    """A late-row filter that also sets `IS_UNIQUE` on records that need no deduplication state.

    Such a record has no duplicate in its micro-batch, and its arrival is over `DEDUP_HORIZON_MS`
    from both earlier batches and any row the filter may still accept. In a backlog of hours or days
    this covers nearly every record. A batch spanning a short time has none, so the check is skipped.
    """

    _ON_TIME_LAYOUT = StructType([*READINGS, StructField(IS_UNIQUE, BooleanType())])

    def __init__(self, readings: DataFrame, base_dir: Dataset, disorder_ms: int = 0):
        super().__init__(readings, base_dir, disorder_ms, per_feed=False)

    def _annotated(
        self, on_time_df: DataFrame, high_watermarks: Mapping[str, int]
    ) -> DataFrame:
        arrival = F.col("arrival_ms")
        min_arrival_ms, max_arrival_ms = (
            on_time_df.agg(F.min(arrival), F.max(arrival)).fillna(0).first()
        )
        from_ms = max(
            [
                min_arrival_ms,
                *(ms + DEDUP_HORIZON_MS + 1 for ms in high_watermarks.values()),
            ]
        )
        to_ms = max_arrival_ms - self._disorder_ms - DEDUP_HORIZON_MS - 1
        if from_ms > to_ms:
            return on_time_df.withColumn(IS_UNIQUE, F.lit(False))
        is_unique = F.col(IS_UNIQUE) & arrival.between(from_ms, to_ms)
        return with_unique_flag(on_time_df, _DEDUP_KEYS).withColumn(
            IS_UNIQUE, is_unique
        )


def deduplicate_within_horizon(
    readings: DataFrame, horizon_ms: int = DEDUP_HORIZON_MS, disorder_ms: int = 0
) -> DataFrame:
    """Return keyed records with no duplicate in the preceding `horizon_ms`. Use with update mode.

    Duplicates share sensor, series and time_ms. Each one resets the horizon, even if it is dropped,
    which rules out `dropDuplicatesWithinWatermark`. Instead, arrivals are bucketed into periods one
    horizon long. Only the first occurrence in a period can be kept, depending on the last one in
    the previous period, so a sliding window spans both. Its state is a single row, partially
    aggregated before the shuffle and evicted when the period ends. Every duplicate re-emits that
    row, so the batch timestamp, which is stable across restarts, identifies new first occurrences.

    Records flagged by `DedupPrefilter` are never dropped and never cause a drop, so they bypass
    the state store.
    """
    arrival = F.col("arrival_ms")
    first = F.col("first")
    use_unique_flag = IS_UNIQUE in readings.columns and horizon_ms <= DEDUP_HORIZON_MS
    is_unique = F.col(IS_UNIQUE).eqNullSafe(True) if use_unique_flag else F.lit(False)
    unique_df = filter_keyed_records(readings).filter(is_unique).select(READINGS.names)
    records = filter_keyed_records(readings).filter(~is_unique)
    records = with_event_time(records, "arrived", "arrival_ms", disorder_ms, horizon_ms)
    window = F.window("arrived", milliseconds(2 * horizon_ms), milliseconds(horizon_ms))
    in_period = F.col("_in_period")
    record_struct = F.struct(arrival, "seq", "_batch_time", "vals")
    deduplicated_df = (
        records.select("*", window, F.current_timestamp().alias("_batch_time"))
        .withColumn("_in_period", arrival >= window_start_ms(horizon_ms) + horizon_ms)
        .groupBy(*_DEDUP_KEYS, "window")
        .agg(
            F.min(F.when(in_period, record_struct)).alias("first"),
            F.max(F.when(~in_period, arrival)).alias("before_ms"),
        )
        .filter(first["_batch_time"] == F.current_timestamp())
        .filter(
            F.col("before_ms").isNull()
            | (first.arrival_ms - F.col("before_ms") > horizon_ms)
        )
        .select("*", "first.*")
        .select(READINGS.names)
    )
    return deduplicated_df.union(unique_df) if use_unique_flag else deduplicated_df
