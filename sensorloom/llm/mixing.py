"""Mixing sources to target weights by Poisson replication, in built-in functions alone."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorloom.llm.scratch import materialize

# A document with more copies than this has them made by several tasks.
COPIES_PER_TASK = 256

_UNIFORM_BITS = 53


def fixed_weights(weights: Mapping[str | None, float]) -> Column:
    """Target weights by source name. Sources that are not named get none."""
    if not all(0 <= weight < float("inf") for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    source = F.col("source")
    named = (
        F.when(source.eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return F.coalesce(*named, F.lit(0.0))


def tempered_weights(exponent: float) -> Column:
    """Target weights of size ** exponent: 1 keeps the shares, and 0 makes them all equal."""
    return F.pow("size", F.lit(exponent))


def repetition_rates(docs: DataFrame, weight: Column, scale: float = 1.0) -> DataFrame:
    """Per source: its size in characters, and how often a document is repeated on average.

    `weight` is an expression on source and size, and need not sum to one. The mix is to have
    `scale` times the size of `docs`. A null or empty text counts as one character.
    """
    size = F.sum(F.greatest(F.length("text"), F.lit(1))).alias("size")
    sources = materialize(
        docs.groupBy("source").agg(size).withColumn("weight", weight)
    ).rows
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    size_per_weight = scale * total_size / total_weight if total_weight else 0.0
    rate = F.col("weight") * size_per_weight / F.col("size")
    return sources.select("source", "size", rate.alias("rate"))


def mix_sources(
    docs: DataFrame,
    weight: Column,
    scale: float = 1.0,
    seed: int = 0,
    add_columns: bool = True,
) -> DataFrame:
    """Repeat or omit documents so that each source has its expected share of the characters.

    A document's number of copies is the Poisson quantile, at its source's repetition rate, of a
    hash of `seed` and doc_id. The result is sorted by a further hash, so retries and other
    partitionings give the same mix. `add_columns` adds copy_no, from 0, and that shuffle_key.

    A null source is a source like any other. The text stands in for a null doc_id. Repeated rows
    each get the same number of copies. Texts of any length and all other columns are copied as
    they are, unless an added column replaces them. No rows, or no weight at all, give no rows.
    """
    rates = repetition_rates(docs, weight, scale).filter("rate > 0")
    distributions = materialize(
        _poisson_distributions(rates), weight=F.size("cumulative")
    )

    # The columns travel under numbers, so that no name of theirs can clash with one used here.
    carried = {f"_{n}": name for n, name in enumerate(docs.columns)}
    doc_hash = F.xxhash64(
        F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), F.col("text"))
    )
    numbered = docs.select("*", "source", doc_hash).toDF(*carried, "own_source", "hash")
    uniform = F.shiftrightunsigned("hash", 64 - _UNIFORM_BITS) / float(
        1 << _UNIFORM_BITS
    )
    n_copies = F.col("fewest") + F.size(
        F.filter("cumulative", lambda share: share <= uniform)
    )
    drawn = (
        numbered.join(
            distributions.lookup, F.col("own_source").eqNullSafe(F.col("source"))
        )
        .select(*carried, "hash", (n_copies - 1).alias("last"))
        .filter("last >= 0")
        .withColumn(
            "first", F.explode(F.sequence(F.lit(0), "last", F.lit(COPIES_PER_TASK)))
        )
    )
    if not rates.filter(F.col("rate") > COPIES_PER_TASK).isEmpty():
        drawn = drawn.repartition("hash", "first")

    numbers = F.sequence("first", F.least(F.col("first") + COPIES_PER_TASK - 1, "last"))
    added = ["copy_no", "shuffle_key"] if add_columns else []
    columns = {name: number for number, name in carried.items()} | {
        name: name for name in added
    }
    return (
        drawn.withColumn("copy_no", F.explode(numbers))
        .withColumn("shuffle_key", F.xxhash64("hash", "copy_no"))
        .orderBy("shuffle_key")
        .select(*columns.values())
        .toDF(*columns)
    )


def _poisson_distributions(rates: DataFrame) -> DataFrame:
    """Per source: the fewest copies to expect, and the cumulative probabilities from there on.

    The counts left out are rarer than a 53-bit hash can tell. Probabilities are built up from the
    ratio of neighbours, rate / count, since exp(-rate) underflows for large rates.
    """
    rate, count = F.col("rate"), F.col("count")
    reach = 9 * F.sqrt(rate) + 15
    fewest = F.greatest(F.floor(rate - reach), F.lit(0))
    source = Window.partitionBy("source")
    so_far = source.orderBy("count")
    log_ratio = F.when(count > fewest, F.log(rate / count)).otherwise(0.0)
    cumulative = F.sort_array(F.collect_list("share")).alias("cumulative")
    return (
        rates.withColumn("count", F.explode(F.sequence(fewest, F.ceil(rate + reach))))
        .withColumn("mass", F.exp(F.sum(log_ratio).over(so_far)))
        .withColumn("share", F.sum("mass").over(so_far) / F.sum("mass").over(source))
        .groupBy("source")
        .agg(F.min(count).alias("fewest"), cumulative)
    )
