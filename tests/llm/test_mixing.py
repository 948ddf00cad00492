"""Tests for Poisson resampling, using a pure-Python quantile function as the reference."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sensorloom.llm import jobs
from sensorloom.llm.mixing import (
    fixed_weights,
    mix_sources,
    repetition_rates,
    tempered_weights,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import with_conflicting_columns
from tests.tables import frame

SOURCED_DOCS_SCHEMA = "doc_id long, text string, source string"


def poisson_quantile(rate, probability):
    count, cdf = 0, math.exp(-rate)
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


def test_copy_counts_match_poisson_quantiles_of_hashes(spark, no_broadcasts):
    rows = [(n, "x" * 10, "web") for n in range(900)]
    rows += [(n, "y" * 9, None) for n in range(900, 1011)]
    docs = frame(
        spark, [*rows, (-1, None, "tiny"), (-2, "", "unwanted")], SOURCED_DOCS_SCHEMA
    )
    weight = fixed_weights({"web": 5, None: 3, "tiny": 2, "absent": 7})
    rates = {
        "web": 5_000.5 / 9_000,
        None: 3_000.3 / 999,
        "tiny": 2_000.2,
        "unwanted": 0.0,
    }
    assert_same_rows(
        repetition_rates(docs, weight).select("source", "rate"), rates.items()
    )

    hashed_df = docs.select(
        "doc_id", "source", F.xxhash64(F.lit(3), F.col("doc_id").cast("string"))
    )
    expected = [
        (doc_id, copy_no)
        for doc_id, source, id_hash in collect_rows(hashed_df)
        if rates[source]
        for copy_no in range(
            poisson_quantile(rates[source], (id_hash % 2**64 >> 11) / 2**53)
        )
    ]
    assert_same_rows(
        mix_sources(docs, weight, seed=3).select("doc_id", "copy_no"), expected
    )


def test_skewed_sources_are_resampled_to_target_weights(spark):
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "repeat('x', 1 + id % 7) AS text",
        "IF(id % 10 > 0, 'hot', 'rare') source",
    )
    mixed_df = mix_sources(docs, fixed_weights({"hot": 1, "rare": 3}), scale=0.5)
    chars_by_source = dict(
        collect_rows(mixed_df.groupBy("source").agg(F.sum(F.length("text"))))
    )
    assert chars_by_source == pytest.approx({"hot": 30_000, "rare": 90_000}, rel=0.04)


def test_output_order_is_shuffled_and_depends_only_on_seed(spark, sample_dir):
    docs = jobs.read_table(spark, sample_dir, "documents")
    weight = tempered_weights(0.5)

    def collect_doc_ids(df):
        return [row.doc_id for row in df.collect()]

    ids = collect_doc_ids(jobs.mix_documents(spark, sample_dir))
    assert ids == collect_doc_ids(mix_sources(docs.repartition(5), weight))
    assert ids != collect_doc_ids(mix_sources(docs, weight, seed=1))
    assert 0.4 < sum(a < b for a, b in zip(ids, ids[1:])) / len(ids) < 0.6


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, "long " * 200_000, "a"),
        (2, None, "a"),
        (2, None, "a"),
        (None, "no id", "a"),
    ]
    docs = with_conflicting_columns(
        frame(spark, rows, SOURCED_DOCS_SCHEMA),
        "doc hash rate size weight first copy_no",
    )
    mixed_df = mix_sources(docs, tempered_weights(1), scale=12)
    assert mixed_df.columns == [*docs.columns, "shuffle_key"]
    row_counts = Counter(
        collect_rows(mixed_df.select("doc_id", "copy_no", F.length("text"), "hash"))
    )
    assert {(key[0], key[2:], n) for key, n in row_counts.items()} == {
        (1, (1_000_000, "extra"), 1),
        (2, (None, "extra"), 2),
        (None, (5, "extra"), 1),
    }
    assert mix_sources(docs.limit(0), tempered_weights(1)).isEmpty()
    assert mix_sources(docs, fixed_weights({})).isEmpty()
    with pytest.raises(ValueError, match="not negative"):
        fixed_weights({"a": -1})


def test_plan_has_one_shuffle_and_no_python_udfs(spark, sample_dir, capsys):
    jobs.mix_documents(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"\bExchange", plan)) == 1 and not re.search(
        "Python|Arrow", plan
    )
