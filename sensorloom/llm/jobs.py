"""Corpus job entry points. Each applies one operator to full tables in a data directory.

The tables are documents (doc_id, text, source), labels (doc_id, quality, toxic), benchmark
(item_id, text), pages (page_id, url, html) and embeddings (vec_id, embedding). Jobs that write an
archive take `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorloom.llm.decontamination import find_leaks
from sensorloom.llm.licenses import with_licenses
from sensorloom.llm.mixing import mix_sources, tempered_weights
from sensorloom.llm.near_duplicates import near_duplicates
from sensorloom.llm.quality import QualityModel, fit_quality, with_quality
from sensorloom.llm.search import top_k
from sensorloom.llm.token_files import read_tokens, write_tokens
from sensorloom.llm.toxicity import fit_toxicity, with_toxicity
from sensorloom.llm.warc import to_page_id, read_warc, write_warc
from sensorloom.sources.inputs import get_input_dataset
from sensorloom.sources.tables import get_job_dataset

TOKENIZER_NAME = "word_bpe_49k.json"
END_ID = 1
MIN_QUALITY_SCORE = 0.3
MIX_EXPONENT = 0.5

# (remainder, modulus): a label is held out of training if crc32(doc_id) % modulus == remainder.
QUALITY_HOLDOUT = 0, 5
TOXICITY_HOLDOUT = 2, 4

VECTOR_SCALE = 64
QUERY_STEP = 20
N_NEIGHBOURS = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir` with all of its stored columns."""
    return get_input_dataset(data_dir, name).read_as_stored(spark)


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer path in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}")
    return os.path.join(directory, TOKENIZER_NAME)


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to the WARC archive `warc`, then read back each record's metadata."""
    location = (get_job_dataset(spark, out_dir) / "warc").location
    write_warc(read_table(spark, data_dir, "pages"), location)
    return read_warc(spark, location).select(
        to_page_id(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        to_page_id(F.col("refers_to")).alias("refers_to"),
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a shuffled, corpus-sized mix, weighting each source by the square root of its size."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), tempered_weights(MIX_EXPONENT)
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(*TOXICITY_HOLDOUT)
    model = fit_toxicity(docs, _read_labels(spark, data_dir, "toxic").filter(~held_out))
    return _select_predictions(with_toxicity(docs, model), held_out)


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence matches, plus the `license` and `dice` of the best, if any."""
    scanned_docs = with_licenses(read_table(spark, data_dir, "documents"))
    best_match_cols = (
        F.get("licenses", 0)[name].alias(name) for name in ("license", "dice")
    )
    return scanned_docs.select("doc_id", *best_match_cols, "licenses")


def export_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to the token archive `tokens` in id order and return their metadata."""
    location = (get_job_dataset(spark, out_dir) / "tokens").location
    docs = read_table(spark, data_dir, "documents")
    write_tokens(docs, location, tokenizer_file(tokenizer_dir), END_ID)
    return describe_tokens(spark, location)


def describe_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Return the start offset, token count and checksum of each document in a token archive."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return read_tokens(spark, location).select("doc_id", "start", "n_tokens", checksum)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    scored_docs = with_quality(docs, train_quality_model(docs, data_dir))
    return _select_predictions(scored_docs, _is_held_out(*QUALITY_HOLDOUT))


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a model on `docs` and the quality labels in `data_dir`, excluding the holdout set."""
    labels = _read_labels(docs.sparkSession, data_dir, "quality")
    return fit_quality(docs, labels.filter(~_is_held_out(*QUALITY_HOLDOUT)))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, with the item id and match position."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, items)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep per group."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w,
                                      lead(word, 3) OVER w, lead(word, 4) OVER w) AS shingle
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 5, 0)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 75 * (a.n + b.n - shared.n)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n
"""


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours for each id divisible by 20, by inner product of floor(64 * x).

    Null vectors and vectors with a null or non-finite component are excluded.
    """

    def quantise(x: Column) -> Column:
        return F.when(F.abs(x) < float("inf"), F.floor(VECTOR_SCALE * x.cast("double")))

    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", quantise).alias("vector")
    )
    return top_k(
        vectors.filter(F.col("vec_id") % QUERY_STEP == 0), vectors, N_NEIGHBOURS
    )


NEAREST_VECTORS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, [floor({VECTOR_SCALE} * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.vector, c.vector)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % {QUERY_STEP} = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scores QUALIFY rank <= {N_NEIGHBOURS}
"""


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _is_held_out(remainder: int, modulus: int) -> Column:
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(checksum % modulus == remainder, F.lit(False))


def _select_predictions(scored_docs: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored_docs.select("doc_id", held_out.alias("held_out"), "score", predicted)
