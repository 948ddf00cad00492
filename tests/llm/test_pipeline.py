"""Tests that each corpus pipeline stage processes the output of the previous stage."""

import random
from itertools import accumulate

import pytest

import corpus_pipeline
from sensorloom.llm import jobs
from tests.compare import assert_same_rows, collect_rows
from tests.faults import crash_at
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.llm.test_tokens import get_token_ids
from tests.tables import frame

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
LABELS_SCHEMA = "doc_id long, quality int"
ITEMS_SCHEMA = "item_id long, text string"


def write_input_tables(spark, data_dir, docs, labels=(), items=()):
    docs.write.parquet(str(data_dir / "documents.parquet"))
    frame(spark, labels, LABELS_SCHEMA).write.parquet(str(data_dir / "labels.parquet"))
    frame(spark, items, ITEMS_SCHEMA).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_stages_drop_expected_docs_and_pipeline_resumes_after_crash(spark, tmp_path):
    rng = random.Random(0)
    item = generate_text(rng, 30)
    clean_texts = [generate_text(rng, 100) for _ in range(200)]
    low_quality_texts = [" | ".join(words(rng, 50)) for _ in range(60)]
    duplicates = [clean_texts[0], clean_texts[1] + " ba ke", "su " + clean_texts[1]]
    texts = [
        *clean_texts,
        *low_quality_texts,
        *duplicates,
        f"{generate_text(rng, 70)} {item}",
    ]
    docs = frame(
        spark,
        [(n, text, "ab"[n % 5 == 0]) for n, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )
    labels = [(n, int(n < 200)) for n in range(20, 250)]
    data_dir = write_input_tables(spark, tmp_path, docs, labels, [(1, item)])
    out_dir = tmp_path / "out"

    with crash_at("token_output"):
        corpus_pipeline.run(spark, data_dir, str(out_dir))
    existing_paths = set(out_dir.rglob("*"))
    result = sorted(
        corpus_pipeline.run(spark, data_dir, str(out_dir)).collect(),
        key=lambda r: r.start,
    )
    new_paths = set(out_dir.rglob("*")) - existing_paths
    assert {path.relative_to(out_dir).parts[0] for path in new_paths} == {
        "token_output"
    }

    def read_doc_ids(stage):
        stage_df = spark.read.parquet(str(out_dir / stage))
        assert stage_df.columns == docs.columns
        assert all(row.text == texts[row.doc_id] for row in stage_df.collect())
        return sorted(row.doc_id for row in stage_df.collect())

    assert read_doc_ids("quality") == [*range(200), 260, 261, 262, 263]
    assert read_doc_ids("near_duplicates") == [*range(200), 263]
    assert read_doc_ids("decontamination") == [*range(200)]
    mixed_ids = read_doc_ids("mixing")
    output_ids = [row.doc_id for row in result]
    assert set(mixed_ids) < set(range(200)) and sum(
        n % 5 == 0 for n in mixed_ids
    ) > 0.25 * len(mixed_ids)
    assert output_ids != sorted(output_ids) == mixed_ids
    token_counts = [
        len(get_token_ids(jobs.tokenizer_file(), texts[n])) + 1 for n in output_ids
    ]
    assert [row[1:3] for row in result] == list(
        zip(accumulate(token_counts, initial=0), token_counts)
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_extra_columns_and_empty_input(
    spark, tmp_path, name, stage
):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(0), 50_000)]
    rows = [(n, text, None) for n, text in enumerate(texts)]
    rows += [(None, "no id", None), (1, "", None)]
    docs = with_conflicting_columns(
        frame(spark, rows, DOCUMENTS_SCHEMA),
        "score kept copy_no shuffle_key rest start",
    )
    data_dir = write_input_tables(spark, tmp_path, docs)

    result = stage(spark, docs, data_dir)
    if name == "token_output":
        assert_same_rows(result.select("doc_id"), docs.select("doc_id"))
    elif name == "mixing":
        assert result.columns == docs.columns and set() < set(
            collect_rows(result)
        ) <= set(collect_rows(docs))
    else:
        assert_same_rows(result, docs.distinct() if name == "near_duplicates" else docs)
    assert stage(spark, docs.limit(0), data_dir).isEmpty()
