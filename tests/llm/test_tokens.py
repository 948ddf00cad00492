"""Tests for token archives and incremental counts, using full-text encoding as the reference."""

import random
import struct
import zlib
from functools import cache
from itertools import accumulate, chain

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from sensorloom.llm import jobs, pretokens
from sensorloom.llm.pretokens import PieceEncoder, cut
from sensorloom.llm.seekable import ArchiveLayout
from sensorloom.llm.token_counts import EDITS_SCHEMA, apply_edits, count_tokens
from sensorloom.llm.token_files import read_tokens, write_tokens
from sensorloom.session import settings_applied
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import frame, load

EDGE_CASE_CHARS = "ab Z'st1.,!?-\n\t\r\x0b\x1c\x85  　̸́<éΣİ語"
tokenizer_of = cache(Tokenizer.from_file)
encoder_of = cache(PieceEncoder)


def get_token_ids(tokenizer_path, text):
    return tokenizer_of(tokenizer_path).encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids, format_char="I"):
    return struct.pack(f"<{len(ids)}{format_char}", *ids)


def assert_encodes(encoder, tokenizer_path, texts):
    encoded = encoder.encode(pa.array(["sliced off", *texts])[1:])
    assert encoded.per_text() == [
        pack_token_ids(get_token_ids(tokenizer_path, text), "H") for text in texts
    ]


def expected_archive_contents(tokenizer_path, rows):
    """Return the expected archive records for `rows`, preserving input order."""
    token_ids = [get_token_ids(tokenizer_path, text) + [1] for _, text in rows]
    offsets = accumulate(map(len, token_ids), initial=0)
    return [
        (row[0], offset, len(ids), pack_token_ids(ids))
        for row, offset, ids in zip(rows, offsets, token_ids)
    ]


def apply_text_edits(text, edits):
    text = text or ""
    for start, n_deleted, inserted in filter(None, edits or []):
        start = max(start or 0, 0)
        text = text[:start] + (inserted or "") + text[start + max(n_deleted or 0, 0) :]
    return text


def random_edits(rng, text, n_edits):
    def generate_insertion():
        return rng.choice(
            [
                "",
                "".join(rng.choices(EDGE_CASE_CHARS, k=3)),
                " ",
                generate_text(rng, 150),
            ]
        )

    n_chars = len(text or "")
    return [
        (rng.randint(-2, n_chars + 2), rng.choice([0, 1, 2, 500]), generate_insertion())
        for _ in range(n_edits)
    ]


@settings(
    max_examples=1_000,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    texts=st.lists(
        st.text(EDGE_CASE_CHARS, max_size=30) | st.text(max_size=30), max_size=4
    )
)
def test_piecewise_encoding_matches_full_text_encoding(any_tokenizer, texts):
    pieces = cut(pa.array(texts, pa.string()))
    assert "".join(pieces.vocabulary.take(pieces.codes).to_pylist()) == "".join(texts)
    assert_encodes(encoder_of(any_tokenizer), any_tokenizer, texts)


def test_encoding_matches_tokenizer_for_characters_at_split_boundaries(any_tokenizer):
    texts = [f" a{c}B{c}.\n{c}  {c} x" for c in map(chr, range(0x3100))]
    assert_encodes(encoder_of(any_tokenizer), any_tokenizer, texts)


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(pretokens, "MAX_REMEMBERED_PIECES", 20)
    encoder = PieceEncoder(jobs.tokenizer_file())
    rng = random.Random(0)
    for n_words in rng.choices([1, 5, 50], k=100):
        assert_encodes(encoder, jobs.tokenizer_file(), [generate_text(rng, n_words)])


def test_rejects_tokenizer_that_merges_across_words(tmp_path):
    Tokenizer(models.BPE({"2": 0, " ": 1, "2 ": 2}, [("2", " ")])).save(
        str(tmp_path / "t.json")
    )
    with pytest.raises(ValueError, match="cannot be applied word by word"):
        PieceEncoder(str(tmp_path / "t.json"))


def test_exports_tokens_for_sample_documents(spark, sample_dir):
    rows = sorted(row[:2] for row in load(sample_dir, "documents"))
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in expected_archive_contents(jobs.tokenizer_file(), rows)
    ]
    assert_same_rows(jobs.export_tokens(spark, sample_dir), expected)


def test_offsets_are_contiguous_across_tasks_and_bundles(
    spark, any_tokenizer, tmp_path
):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 60_000),
        *(generate_text(rng, 40) for _ in range(150)),
    ]
    rows = [
        (None, "no id"),
        (-9, "a tie"),
        (-9, "a tie"),
        (-9, "the tie"),
        *enumerate(texts),
    ]
    docs = with_conflicting_columns(
        frame(spark, rng.sample(rows, len(rows)), DOCS_SCHEMA), "start place bundle"
    )
    with settings_applied(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_tokens(
            docs, str(tmp_path), any_tokenizer, 1, layout=ArchiveLayout(400, 1_500)
        )
    assert len(list((tmp_path / "bundles").iterdir())) > 12

    expected = expected_archive_contents(any_tokenizer, rows)
    assert_same_rows(read_tokens(spark, str(tmp_path)), expected)
    requested_ids = frame(spark, [(3,), (77,), (10**6,)], "doc_id long")
    expected_subset = [row for row in expected if row[0] in (3, 77)]
    assert_same_rows(read_tokens(spark, str(tmp_path), requested_ids), expected_subset)


@pytest.mark.parametrize(
    "rows", [[(5, "last first"), (1, None), (5, "last first"), (3, "c")], []]
)
def test_unsorted_write_preserves_input_order(spark, tmp_path, rows):
    write_tokens(
        frame(spark, rows, DOCS_SCHEMA),
        str(tmp_path),
        jobs.tokenizer_file(),
        1,
        sort=False,
    )
    assert_same_rows(
        read_tokens(spark, str(tmp_path)),
        expected_archive_contents(jobs.tokenizer_file(), rows),
    )


@pytest.mark.parametrize("task_bytes", ["4k", "128m"])
def test_unsorted_write_preserves_parquet_row_order(spark, tmp_path, task_bytes):
    rng = random.Random(0)
    tokenizer_path = jobs.tokenizer_file()
    parts = [
        [(rng.randrange(999), generate_text(rng, 20)) for _ in range(n)]
        for n in (5, 120, 30, 60)
    ]
    (tmp_path / "docs").mkdir()
    for part_id, part in enumerate(parts, 99_998):
        table = pa.table(list(zip(*part)), ["doc_id", "text"])
        pq.write_table(
            table, tmp_path / "docs" / f"part-{part_id}.parquet", row_group_size=10
        )
    rows = list(chain(*parts))
    docs = spark.read.parquet(str(tmp_path / "docs"))

    joined_df = docs.join(docs.select("doc_id").distinct(), "doc_id").orderBy("text")
    cases = {
        "plain": (docs, rows),
        "joined": (joined_df, sorted(rows, key=lambda row: row[1])),
    }
    partition_conf = {
        "maxPartitionBytes": task_bytes,
        "openCostInBytes": "0",
        "minPartitionNum": "1",
    }
    for name, (source_df, expected) in cases.items():
        with settings_applied(
            spark, {f"spark.sql.files.{k}": v for k, v in partition_conf.items()}
        ):
            write_tokens(source_df, str(tmp_path / name), tokenizer_path, 1, sort=False)
        assert_same_rows(
            read_tokens(spark, str(tmp_path / name)),
            expected_archive_contents(tokenizer_path, expected),
        )


def test_stored_token_trees_stay_consistent_across_two_edit_batches(
    spark, any_tokenizer, tmp_path
):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS[:-1], *(generate_text(rng, n) for n in range(1, 900, 30))]
    texts += ["".join(rng.choices(EDGE_CASE_CHARS, k=1_500)) for _ in range(30)]
    rows = [
        (text, random_edits(rng, text, 40), random_edits(rng, text, 3))
        for text in texts
    ]
    rows += [
        ("a b", None, [None, (None, None, None)]),
        ("a b", [(0, 9, None)], [(5, -1, "c")]),
    ] * 2
    docs = frame(
        spark, rows, f"text string, first {EDITS_SCHEMA}, second {EDITS_SCHEMA}"
    )

    counts_df = count_tokens(
        with_conflicting_columns(docs, "token_tree n_tokens"), any_tokenizer
    )
    apply_edits(counts_df, F.col("first"), any_tokenizer).write.parquet(
        str(tmp_path / "trees")
    )
    stored_df = spark.read.parquet(str(tmp_path / "trees"))
    result = apply_edits(stored_df, F.col("second"), any_tokenizer)

    versions = [
        (apply_text_edits(text, a), apply_text_edits(apply_text_edits(text, a), b))
        for text, a, b in rows
    ]
    expected = [
        (v[1], *(len(get_token_ids(any_tokenizer, text)) for text in v))
        for v in versions
    ]
    assert_same_rows(result.select("text", "n_tokens_before", "n_tokens"), expected)
    for (tree,) in result.select("token_tree").collect():
        for sums in tree:
            assert all(
                sums[n] == sums[2 * n] + sums[2 * n + 1]
                for n in range(1, len(sums) // 2)
            )


def test_edit_to_long_text_reencodes_only_local_context(spark):
    tokenizer_path = jobs.tokenizer_file()
    text = generate_text(random.Random(0), 100_000)
    counts_df = count_tokens(make_docs(spark, [text]), tokenizer_path)
    # Inflate every stored sum by a constant to verify that the tree is reused, not rebuilt.
    inflated_sums = F.transform("token_tree.tokens", lambda n: n + 7)
    counts_df = counts_df.withColumn(
        "token_tree", F.col("token_tree").withField("tokens", inflated_sums)
    )
    row = apply_edits(
        counts_df, F.expr("array(struct(200000, 3, 'new words'))"), tokenizer_path
    ).first()
    assert row.n_tokens_before == len(get_token_ids(tokenizer_path, text)) + 7
    assert row.n_tokens == len(get_token_ids(tokenizer_path, row.text))
    assert row.n_chars_reencoded < 700


def test_rebuilds_missing_invalid_or_stale_token_trees(spark):
    tokenizer_path = jobs.tokenizer_file()
    edits = F.expr("array(struct(0, 0, 'one '))")
    docs = make_docs(spark, ["two three"])
    stale_df = count_tokens(make_docs(spark, ["x"]), tokenizer_path).withColumn(
        "text", F.lit("two three")
    )
    for df in (docs, with_conflicting_columns(docs, "token_tree"), stale_df):
        assert_same_rows(
            apply_edits(df, edits, tokenizer_path).select("n_tokens"), [(3,)]
        )
    assert apply_edits(docs.limit(0), edits, tokenizer_path).isEmpty()
