"""Separate unique rows from potential duplicates without shuffling the rows themselves.

Most readings are unique. Grouping all of them to resolve a few duplicates would sort and shuffle
every id and value, so only a hash of each key is shuffled.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.session import checkpoint_frame

IS_UNIQUE = "_is_lone"

_SLOTS = 1 << 20


def with_unique_flag(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `IS_UNIQUE`, which is true only if no other row has the same `keys`.

    Uses a blocked Bloom filter: each duplicate hash sets three bits in one of about a million
    slots, which bounds the broadcast size. False positives leave some unique rows unflagged, so
    unflagged rows need an exact comparison. The false positive rate grows with the number of
    duplicate keys. `df` is scanned twice, the first time eagerly.
    """
    digest = F.col("_digest")
    slot = F.pmod(digest, F.lit(_SLOTS))
    bits = (
        F.expr(f"shiftleft(1L, int(shiftright(_digest, {offset}) & 63))")
        for offset in (40, 46, 52)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    hashed = df.withColumn("_digest", F.xxhash64(*keys))
    duplicates = hashed.groupBy(digest).count().filter("count > 1")
    bloom_filter = checkpoint_frame(
        duplicates.groupBy(slot.alias("_slot")).agg(F.bit_or(mask).alias("_taken"))
    )
    is_unique = F.zeroifnull("_taken").bitwiseAND(mask) != mask
    joined = hashed.join(F.broadcast(bloom_filter), slot == F.col("_slot"), "left")
    return joined.select(*df.columns, is_unique.alias(IS_UNIQUE))
