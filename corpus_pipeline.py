"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, mix and encode.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `labels` and `benchmark`
tables. All stages except the last preserve the columns of `docs`, including any extra ones. Null
text is treated as empty, and empty input produces empty output. See each operator for edge cases.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from sensorloom.llm import jobs
from sensorloom.llm.decontamination import drop_leaks
from sensorloom.llm.mixing import mix_sources, tempered_weights
from sensorloom.llm.near_duplicates import drop_near_duplicates
from sensorloom.llm.quality import filter_by_quality
from sensorloom.llm.token_files import write_tokens
from sensorloom.session import build_session
from sensorloom.sources import files
from sensorloom.sources.tables import get_job_dataset


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier. All rows are kept if there are no labels."""
    return filter_by_quality(
        docs, jobs.train_quality_model(docs, sf_dir), jobs.MIN_QUALITY_SCORE
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest doc_id per near-duplicate group, plus rows with no words or a null id."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains an exact or fuzzy match of a benchmark item."""
    return drop_leaks(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to rebalance the sources, then shuffle. Upsampled rows keep their doc_id."""
    return mix_sources(docs, tempered_weights(jobs.MIX_EXPONENT), add_columns=False)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tokenize all rows into the `tokens` archive in mix order and return a summary of each."""
    archive = get_job_dataset(spark, out_dir) / "tokens"
    if not files.exists(spark, (archive / "index").location):
        write_tokens(
            docs, archive.location, jobs.tokenizer_file(), jobs.END_ID, sort=False
        )
    return jobs.describe_tokens(spark, archive.location)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the output of the final stage.

    Each stage's output is saved under its name as a Parquet table in `out_dir` and read by the next
    stage. Rerunning with the same `out_dir` resumes after the last completed stage.
    """
    output_root = get_job_dataset(spark, out_dir)
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = output_root / name
        if not files.exists(spark, table.location):
            options = {"out_dir": output_root.location} if stage is encode else {}
            table.create(stage(spark, docs, sf_dir, **options))
        docs = table.read_as_stored(spark)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("out_dir", help="where the stages and the token archive go")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.out_dir).show()
