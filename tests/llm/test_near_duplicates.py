"""Tests for near-duplicate clustering, using all-pairs Jaccard similarity as the reference."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from sensorloom.llm import jobs
from sensorloom.llm import near_duplicates as operator
from sensorloom.llm.minhash import MinHash
from sensorloom.llm.near_duplicates import drop_near_duplicates, near_duplicates
from sensorloom.llm.stars import find_connected_components
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.tables import frame


def shingles(text):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, bool(tokens)))}


def cluster_brute_force(texts):
    shingle_sets, roots = [shingles(text) for text in texts], list(range(len(texts)))
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        if (
            set_a
            and roots[a] != roots[b]
            and 100 * len(set_a & set_b) >= 75 * len(set_a | set_b)
        ):
            min_root, max_root = sorted([roots[a], roots[b]])
            roots = [min_root if root == max_root else root for root in roots]
    return [(n, len(shingle_sets[n]), root, n == root) for n, root in enumerate(roots)]


def make_variant(rng, base, n_changes):
    variant = list(base)
    for pos in rng.sample(range(len(base)), n_changes):
        variant[pos] = f"new{rng.random()}"
    return " ".join(variant)


def make_borderline_texts():
    """Generate clusters whose pairwise and hub similarities are mostly just below the threshold."""
    rng = random.Random(0)
    base = words(rng, 200)
    long_text = words(rng, 600)
    passage = generate_text(rng, 70)
    texts = [
        " ".join(base),
        *(make_variant(rng, base, rng.randint(2, 9)) for _ in range(120)),
    ]
    texts += [" ".join(long_text[start : start + 104]) for start in range(0, 490, 14)]
    texts += [f"{passage} {generate_text(rng, rng.randint(5, 60))}" for _ in range(100)]
    texts += [generate_text(rng, 50) for _ in range(20)] * 2
    return rng.sample(texts, len(texts))


def make_templated_texts(rng, template, suffix_lengths):
    """Return `template` with a unique suffix for each word count in `suffix_lengths`."""
    return [
        " ".join([template, *(f"own{rng.random()}" for _ in range(n))])
        for n in suffix_lengths
    ]


def test_sample_results_match_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    clusters = jobs.group_near_duplicates(spark, data_dir)
    assert_matches_sql(clusters, jobs.NEAR_DUPLICATE_GROUPS_SQL, data_dir)


def test_matches_brute_force_with_small_blocks_and_no_broadcasts(spark, no_broadcasts):
    texts = make_borderline_texts()
    clusters = near_duplicates(make_docs(spark, texts), block_shingles=10_000)
    assert_same_rows(clusters, cluster_brute_force(texts))


def test_handles_edge_case_texts_and_exact_threshold(spark):
    rng = random.Random(0)
    tokens = [f"w{n}" for n in range(200)]
    long_text = words(rng, 80_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE\n",
        "a b c",
        "A\tb  c",
        "a b c d",
        "É",
        "é",
        "ha " * 9,
    ]
    texts += [
        " ".join(tokens[:104]),
        " ".join(tokens[:79]),
        " ".join(tokens[96:]),
        " ".join(tokens[122:]),
    ]
    texts += [
        " ".join(long_text),
        make_variant(rng, long_text, 1_000),
        " ".join(long_text[:50_000]),
        "ha " * 5,
    ]
    docs = with_conflicting_columns(
        make_docs(spark, texts), "node parent group least sketch component_id"
    )
    expected = cluster_brute_force(texts)
    assert [row[2] for row in expected[25:32]] == [25, 25, 27, 28, 29, 29, 31]
    assert_same_rows(near_duplicates(docs), expected)


def test_large_clusters_and_shared_passages_skip_block_comparison(spark, monkeypatch):
    rng = random.Random(0)
    base = words(rng, 150)
    passage = generate_text(rng, 60)
    texts = [make_variant(rng, base, n % 2) for n in range(2_000)]
    texts += [f"{passage} {generate_text(rng, 40)}" for _ in range(1_000)]
    monkeypatch.setattr(operator, "_block_links", None)
    clusters = near_duplicates(make_docs(spark, texts)).select("doc_id", "component_id")
    assert_same_rows(clusters, [(n, 0 if n < 2_000 else n) for n in range(3_000)])


def test_templated_texts_are_compared_only_with_their_template(spark, monkeypatch):
    rng = random.Random(0)
    block_rows = []
    block_links = operator._block_links

    def spy_block_links(blocks, *args):
        block_rows.extend(blocks.rows.collect())
        return block_links(blocks, *args)

    monkeypatch.setattr(operator, "_block_links", spy_block_links)
    # Each variant has a Jaccard similarity of 83% with its template and 71% with other variants.
    absent_template = generate_text(rng, 104)
    present_template = generate_text(rng, 104)
    texts = make_templated_texts(
        rng, absent_template, [20] * 300
    ) + make_templated_texts(rng, present_template, [20] * 300 + [0])
    clusters = near_duplicates(make_docs(spark, texts), block_shingles=10_000)
    assert_same_rows(
        clusters.select("doc_id", "component_id"),
        [(n, min(n, 300)) for n in range(601)],
    )
    assert min(row.doc_id for row in block_rows) >= 300
    assert sum(
        row.last_partner - row.first_partner + 1 for row in block_rows
    ) < 2 * len(block_rows)


def test_templated_texts_near_threshold_match_brute_force(spark):
    rng = random.Random(0)
    # With 100 shared shingles, two texts match if their suffixes total at most 33 words.
    suffix_length_groups = [
        (30, 18, 17, 16),
        (18, 17, 17),
        (33, 24, 23, 10, 10),
        (34, 29, 28, 16, 5),
    ]
    texts = []
    for *repeated_lengths, min_length in suffix_length_groups:
        texts += make_templated_texts(
            rng, generate_text(rng, 104), [*repeated_lengths * 12, min_length]
        )
    clusters = near_duplicates(make_docs(spark, texts), block_shingles=3_000)
    assert_same_rows(clusters, cluster_brute_force(texts))


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    rows = [
        (3, "x y"),
        (2, "X Y"),
        (2, "X Y"),
        (4, "a"),
        (4, "b"),
        (5, None),
        (6, None),
    ]
    docs = with_conflicting_columns(
        frame(spark, [*rows, (None, "x y")], DOCS_SCHEMA), "doc rank count kept"
    )
    expected = [(2, "X Y"), (4, "b"), (5, None), (6, None), (None, "x y")]
    deduplicated_df = drop_near_duplicates(docs.select(docs.columns[::-1]))
    assert deduplicated_df.columns == docs.columns[::-1]
    assert_same_rows(deduplicated_df, [("extra",) * 4 + row[::-1] for row in expected])


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(make_docs(spark, [])).isEmpty()


def test_minhash_and_band_collision_rates_match_theory():
    sequences = [[f"{pair}-{n}" for n in range(164)] for pair in range(600)]
    texts = [
        " ".join(part) for tokens in sequences for part in (tokens[:144], tokens[20:])
    ]
    sketches = MinHash().sketches(pa.array(texts))
    signatures, bands = (
        np.array(sketches.field(name).to_pylist()) for name in ("signature", "bands")
    )
    collision_counts = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collision_counts.mean() == pytest.approx(96, abs=0.7)
    assert collision_counts.std() == pytest.approx(24**0.5, rel=0.1)
    assert (bands[::2] == bands[1::2]).mean() == pytest.approx(0.75**4, abs=0.015)


def test_finds_components_of_shuffled_chain_and_star_across_tasks(spark, monkeypatch):
    monkeypatch.setattr("sensorloom.llm.stars.LINKS_PER_TASK", 100)
    chain = random.Random(0).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] * 2
    edges += [(500, leaf) for leaf in range(100, 400)]
    expected = [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in (*range(101, 400), 500)
    ]
    assert_same_rows(
        find_connected_components(frame(spark, edges, "node long, parent long")).rows,
        expected,
    )
