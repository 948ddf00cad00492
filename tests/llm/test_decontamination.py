"""Tests for seeded alignment, using full-text Smith-Waterman as the reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark import Broadcast, SparkContext

from sensorloom.llm import decontamination, jobs
from sensorloom.llm.arrays import HashIndex
from sensorloom.llm.decontamination import (
    SeedIndex,
    Segments,
    align,
    drop_leaks,
    find_leaks,
)
from sensorloom.llm.scratch import MAX_BROADCAST_ROWS_SETTING
from sensorloom.session import settings_applied
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.tables import frame, load

ITEMS_SCHEMA = "item_id long, text string"


def smith_waterman(item, text):
    best_score, prev_row = 0, [0] * (len(text) + 1)
    for item_word in item:
        row = [0]
        for n, text_word in enumerate(text):
            diagonal_score = prev_row[n] + (2 if item_word == text_word else -1)
            row.append(max(0, diagonal_score, prev_row[n + 1] - 1, row[n] - 1))
        best_score, prev_row = max(best_score, *row), row
    return best_score


def paraphrase(rng, item):
    """Apply a random substitution, deletion or insertion to about 20% of the words."""
    edit_ops = [lambda word: ["other"], lambda word: [], lambda word: [word, "indeed"]]
    edits = (
        rng.choice(edit_ops)(word) if rng.random() < 0.2 else [word] for word in item
    )
    return [word for edit in edits for word in edit]


def find_leaks_in_chunk(texts, items):
    """Return the (text index, item index) pair of each leak, treating every word as rare."""
    segments = Segments(pa.table({"item_id": range(len(items)), "text": items}))
    chunk = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    leaks = SeedIndex(segments, np.zeros(1)).leaks(chunk, 0.4)
    return {
        (row["doc_id"], row["item_id"]) for batch in leaks for row in batch.to_pylist()
    }


def test_vectorised_alignment_matches_smith_waterman():
    rng = np.random.default_rng(0)
    items = rng.integers(0, 5, (200, 12))
    passages = rng.integers(0, 5, (200, 30))
    expected = list(map(smith_waterman, items.tolist(), passages.tolist()))
    assert align(items, passages)[0].tolist() == expected


@pytest.mark.parametrize("shard_bytes", [1 << 20, 700])
def test_paraphrase_scores_match_full_alignment(spark, shard_bytes):
    rng = random.Random(0)
    items = [words(rng, n) for n in (20, 30, 40, 50, 64)]
    texts = [
        words(rng, 50) + paraphrase(rng, item) + words(rng, 20) for item in items * 8
    ]
    texts += [words(rng, 120) for _ in range(30)]
    expected = [
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := smith_waterman(item, text)) >= 0.4 * 2 * len(item)
    ]
    assert len(expected) == 40
    benchmark = frame(
        spark, [(n, " ".join(item)) for n, item in enumerate(items)], ITEMS_SCHEMA
    )
    docs = make_docs(spark, [" ".join(text) for text in texts])
    leaks = find_leaks(docs, benchmark, shard_bytes=shard_bytes)
    assert_same_rows(leaks.select("doc_id", "item_id", "score"), expected)


def items_of_one_template(rng, n_items):
    """Return items that differ at three word positions, plus one more variant as the document."""
    template = words(rng, 40)
    variants = [
        [
            f"n{n}x{pos}" if pos in (8, 20, 31) else word
            for pos, word in enumerate(template)
        ]
        for n in range(n_items + 1)
    ]
    return variants[1:], variants[0]


def items_of_one_passage(rng, n_items):
    """Return items that each append a unique question to a shared passage, plus the passage."""
    passage = words(rng, 52)
    return [
        passage + [f"n{n}x{pos}" for pos in range(10)] for n in range(n_items)
    ], passage


@pytest.mark.parametrize("n_items", [17, 60])
@pytest.mark.parametrize("family", [items_of_one_template, items_of_one_passage])
def test_shared_text_is_reported_for_every_item(spark, family, n_items):
    rng = random.Random(0)
    items, leaked_words = family(rng, n_items)
    text = words(rng, 45) + leaked_words + words(rng, 20)
    docs = make_docs(
        spark, [" ".join(text), *(generate_text(rng, 200) for _ in range(50))]
    )
    benchmark = frame(
        spark, [(n, " ".join(item)) for n, item in enumerate(items)], ITEMS_SCHEMA
    )
    leaks = find_leaks(docs, benchmark).select("doc_id", "item_id", "score")
    assert leaks.count() == n_items
    assert_same_rows(
        leaks, [(0, n, smith_waterman(item, text)) for n, item in enumerate(items)]
    )


def test_shared_passage_of_common_words_is_seeded_for_every_item():
    items, passage = items_of_one_passage(random.Random(0), 17)
    segments = Segments(
        pa.table({"item_id": range(17), "text": list(map(" ".join, items))})
    )
    chunk = pa.record_batch({"doc_id": [0], "text": [" ".join(passage)]})
    leaks = SeedIndex(segments, np.ones(1)).leaks(chunk, 0.4)
    assert {
        item_id for batch in leaks for item_id in batch["item_id"].to_pylist()
    } == set(range(17))


def test_detects_common_word_question_without_its_rare_preamble(spark):
    rng = random.Random(0)
    preamble = " ".join(f"n{n}" for n in range(15))
    questions = [" ".join(rng.choices("abcdefghijklmnopqrst", k=30)) for _ in range(20)]
    benchmark = frame(
        spark,
        [(n, f"{preamble} {text}") for n, text in enumerate(questions)],
        ITEMS_SCHEMA,
    )
    leaks = find_leaks(make_docs(spark, questions), benchmark).select(
        "doc_id", "item_id", "score"
    )
    assert_same_rows(leaks, [(n, n, 60) for n in range(20)])


def test_broadcasts_one_benchmark_shard_at_a_time(spark, monkeypatch):
    deltas = []
    broadcast = SparkContext.broadcast
    destroy = Broadcast.destroy
    monkeypatch.setattr(
        SparkContext, "broadcast", lambda *args: deltas.append(1) or broadcast(*args)
    )
    monkeypatch.setattr(
        Broadcast, "destroy", lambda *args: deltas.append(-1) or destroy(*args)
    )
    texts = [generate_text(random.Random(seed), 30) for seed in range(6)]
    benchmark = frame(spark, list(enumerate(texts)), ITEMS_SCHEMA)
    leaks = find_leaks(make_docs(spark, texts), benchmark, shard_bytes=500)
    assert_same_rows(leaks.select("doc_id", "item_id"), [(n, n) for n in range(6)])
    assert deltas == [1, -1] * 3


def test_large_benchmark_is_joined_without_collecting_to_driver(spark, monkeypatch):
    rng = random.Random(0)
    items, variant = items_of_one_template(rng, 17)
    items += [words(rng, n) for n in (1, 6, 30, 500)]
    texts = [" ".join(words(rng, 70) + paraphrase(rng, item)) for item in items[-4:]]
    texts += [*map(" ".join, [variant, variant, *items[-4:]]), *EDGE_CASE_TEXTS]
    docs = frame(
        spark, [*enumerate(texts), (None, texts[2]), (3, texts[3])], DOCS_SCHEMA
    ).coalesce(2)
    rows = [
        *enumerate(map(" ".join, items)),
        (None, " ".join(variant)),
        (30, None),
        (31, "?!"),
    ]
    benchmark = frame(spark, rows, ITEMS_SCHEMA)
    expected = collect_rows(find_leaks(docs, benchmark))

    collected_cols, to_arrow = [], type(docs).toArrow
    monkeypatch.setattr(
        type(docs),
        "toArrow",
        lambda df: collected_cols.extend(df.columns) or to_arrow(df),
    )
    with settings_applied(spark, {MAX_BROADCAST_ROWS_SETTING: "100"}):
        leaks = find_leaks(docs, benchmark)
    assert len(expected) > 36 and not {"item_id", "text", "words"} & set(collected_cols)
    assert_same_rows(leaks, expected)


def test_frequent_phrase_is_joined_in_bounded_batches(monkeypatch):
    index = HashIndex(np.ones(40, np.uint64))
    probes = np.arange(60, dtype=np.uint64) % 2
    batches = [np.array(pairs) for pairs in index.join_in_portions(probes, 100)]
    assert max(batch.shape[1] for batch in batches) < 100 + 40
    assert (np.hstack(batches) == index.join(probes)).all()

    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 100)
    phrase = generate_text(random.Random(0), 12)
    leaks = find_leaks_in_chunk(
        [phrase, ""] * 15, [f"{phrase} n{n}" for n in range(40)]
    )
    assert leaks == {
        (doc_id, item_id) for doc_id in range(0, 30, 2) for item_id in range(40)
    }


def test_short_templated_items_are_aligned_only_with_exact_copies(monkeypatch):
    aligned = []
    monkeypatch.setattr(
        decontamination, "align", lambda a, b: aligned.extend(a) or align(a, b)
    )
    items = [f"ba ke mi no su n{n}" for n in range(500)]
    texts = [f"ta ba ke mi no su n{n} ri" for n in range(490, 600)]
    assert find_leaks_in_chunk(texts, items) == {(n, 490 + n) for n in range(10)}
    # Each copy is aligned forwards and backwards.
    assert len(aligned) == 2 * 10


def test_sample_leaks_match_exact_substring_search(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    items = load(data_dir, "benchmark")
    expected = [
        (doc.doc_id, item.item_id)
        for doc in load(data_dir, "documents")
        for item in items
        if " ".join(item.text.split()) in " ".join(doc.text.split())
    ]
    leaks = jobs.find_benchmark_leaks(spark, data_dir)
    assert expected
    assert_same_rows(leaks.select("doc_id", "item_id"), expected)


def test_detects_every_copy_of_frequently_leaked_item(spark):
    rng = random.Random(0)
    item = generate_text(rng, 25)
    docs = make_docs(
        spark, [generate_text(rng, 30) + f" {item}" * (n % 3 == 0) for n in range(900)]
    )
    leaks = find_leaks(docs, frame(spark, [(7, item)], ITEMS_SCHEMA))
    assert_same_rows(leaks, [(n, 7, 50, 1.0, 30, 54) for n in range(0, 900, 3)])


def test_handles_edge_case_rows_long_texts_and_long_items(spark):
    rng = random.Random(0)
    question = words(rng, 20)
    long_item = words(rng, 3_000)
    uppercased = "« " + ",\n".join(question).upper() + " »"
    texts = [
        f"{generate_text(rng, 150_000)} {uppercased}",
        " ".join(long_item[2_950:]),
        " ".join(question[:7]),
    ]
    rows = [*enumerate(texts + EDGE_CASE_TEXTS), (1, texts[1]), (None, uppercased)]
    docs = with_conflicting_columns(
        frame(spark, rows, DOCS_SCHEMA), "item_id score best"
    )
    items = [(1, " ".join(question))] * 2 + [
        (None, " ".join(long_item)),
        (3, None),
        (4, "?!"),
    ]
    benchmark = frame(spark, [*items, (5, "One.")], ITEMS_SCHEMA)

    expected = [
        (0, 1, 40, 1.0, 150_000, 150_019),
        (1, None, 100, 100 / 128, 0, 49),
        (6, 5, 2, 1.0, 0, 0),
        (None, 1, 40, 1.0, 0, 19),
    ]
    assert_same_rows(find_leaks(docs, benchmark), expected)
    clean_rows = [row for row in collect_rows(docs) if row[0] not in (0, 1, 6, None)]
    assert_same_rows(drop_leaks(docs, benchmark), clean_rows)
    assert find_leaks(docs, benchmark.limit(0)).isEmpty()
    assert find_leaks(docs.limit(0), benchmark).isEmpty()
