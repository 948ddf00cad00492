"""Group near duplicates with MinHash LSH, without enumerating all pairs in a bucket.

1. Documents with identical shingle sets are collapsed to a single representative.
2. Each member of an LSH bucket is compared with a hub (the minimum id in one of its buckets), first
   by signature and then by full shingle set. This connects most of any group, however large, in
   linear time.
3. A bucket that still spans multiple groups is unresolved. Its documents can have further matches
   only if enough of their shingles occur in other groups, which prunes those that merely share a
   passage.
4. The remaining documents are compared exactly, in pairs of size-bounded blocks, within each area
   (a set of groups connected by unresolved buckets). An area's largest group is not compared with
   itself. Low-overlap documents (`is_aloof`), such as form letters, have too much unique content to
   match one another, so those comparisons are skipped as well.

Two similar documents that share a band and pass the signature filter always end up in one group.
Only step 4 can be quadratic, and only when many documents have almost no unique shingles.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorloom.llm.memory import memory_returned
from sensorloom.llm.minhash import SKETCH_SCHEMA, MinHash
from sensorloom.llm.scratch import StoredTable, materialize
from sensorloom.llm.stars import find_connected_components, with_roots
from sensorloom.llm.texts import apply_text_udf

BLOCK_SHINGLES = 500_000

# Short documents count as this many shingles, which also bounds the number of documents per block.
_MIN_LOAD = 500


def near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Group near duplicates, returning one row per doc_id with n_shingles, component_id and kept.

    component_id is the minimum doc_id in the document's connected component. Texts are split on
    ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle size forms a
    single shingle. Null texts and texts without words match nothing. Rows with the same doc_id are
    deduplicated, keeping the lexicographically greatest text, and null ids are excluded. Long texts
    are not truncated, other columns are ignored, and empty input gives an empty result.
    """
    return _find_components(_deduplicate_by_id(docs), minhash, block_shingles)


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return one row per document kept by `near_duplicates`, plus all rows with a null doc_id."""
    docs = _deduplicate_by_id(docs)
    dropped_ids = (
        _find_components(docs, minhash, BLOCK_SHINGLES)
        .filter("NOT kept")
        .select("doc_id")
    )
    return docs.join(materialize(dropped_ids).lookup, "doc_id", "left_anti").select(
        docs["*"]
    )


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by non-null doc_id, keeping the greatest text. Only duplicates are shuffled."""
    id_counts = docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count()
    duplicate_ids = materialize(id_counts.filter("count > 1").select("doc_id"))
    if not duplicate_ids.size:
        return docs
    packed_docs = docs.select("doc_id", F.struct("*").alias("doc"))
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("doc.text")))
    ranked_duplicates = packed_docs.join(
        duplicate_ids.lookup, "doc_id", "left_semi"
    ).withColumn("rank", rank)
    unique_docs = packed_docs.join(duplicate_ids.lookup, "doc_id", "left_anti")
    return unique_docs.union(ranked_duplicates.filter("rank = 1").drop("rank")).select(
        "doc.*"
    )


def _find_components(
    docs: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    sketch = apply_text_udf(minhash.sketches, SKETCH_SCHEMA).alias("sketch")
    sketches = materialize(
        texts.select("doc_id", sketch).select("doc_id", "sketch.*")
    ).rows

    non_empty_sketches = sketches.filter("n_shingles > 0")
    exact_duplicates = _with_group_min(
        non_empty_sketches.select("fingerprint", "doc_id"), "fingerprint", "doc_id"
    )
    exact_duplicates = materialize(
        exact_duplicates.filter("least < doc_id").selectExpr(
            "doc_id AS node", "least AS parent"
        )
    )
    representatives = non_empty_sketches.join(
        exact_duplicates.lookup, F.col("doc_id") == F.col("node"), "left_anti"
    )
    components = _link_near_duplicates(texts, representatives, minhash, block_shingles)

    shingle_counts = with_roots(
        sketches.select("doc_id", "n_shingles"), exact_duplicates, "doc_id", "original"
    )
    return with_roots(
        shingle_counts, components, "original", "component_id"
    ).selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id = component_id AS kept"
    )


def _link_near_duplicates(
    texts: DataFrame, sketches: DataFrame, minhash: MinHash, block_shingles: int
) -> StoredTable:
    """Return the connected components of documents with distinct shingle sets, as star graphs."""
    doc_buckets = sketches.select(F.explode("bands").alias("bucket"), "doc_id")
    bucket_members = materialize(_with_group_min(doc_buckets, "bucket", "doc_id")).rows
    candidate_ids = materialize(bucket_members.select("doc_id").distinct()).lookup
    sketches = sketches.join(candidate_ids, "doc_id", "left_semi").drop("fingerprint")
    shingles = apply_text_udf(minhash.shingle_sets, "array<bigint>").alias("shingles")
    sets = materialize(
        texts.join(candidate_ids, "doc_id", "left_semi").select("doc_id", shingles)
    ).rows

    components = find_connected_components(
        _find_hub_links(bucket_members, sketches, sets, minhash)
    )

    member_groups = with_roots(
        bucket_members.drop("least"), components, "doc_id", "group"
    )
    unresolved_members = materialize(
        _with_group_min(member_groups, "bucket", "group").drop("least")
    )
    if not unresolved_members.size:
        return components
    cross_group_candidates = _find_cross_group_candidates(
        unresolved_members.rows, sets, minhash
    )
    candidate_members = unresolved_members.rows.join(
        cross_group_candidates.lookup, "doc_id", "left_semi"
    )
    group_edges = _with_group_min(candidate_members, "bucket", "group").filter(
        "least < group"
    )
    areas = find_connected_components(
        group_edges.selectExpr("group AS node", "least AS parent").distinct()
    )
    if not areas.size:
        return components

    blocks = materialize(
        _assign_blocks(
            with_roots(cross_group_candidates.rows, areas, "group", "area"),
            block_shingles,
        )
    )
    if not blocks.size:
        return components
    return find_connected_components(
        components.rows.union(_block_links(blocks, sketches, sets, minhash))
    )


def _with_group_min(df: DataFrame, key: str, value: str) -> DataFrame:
    """Keep rows whose key has multiple distinct values, adding the per-key minimum as `least`."""
    value_ranges = df.groupBy(key).agg(
        F.min(value).alias("least"), F.max(value).alias("greatest")
    )
    return df.join(
        materialize(value_ranges.filter("least < greatest").drop("greatest")).lookup,
        key,
    )


def _find_hub_links(
    bucket_members: DataFrame, sketches: DataFrame, sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return each document's edge to its best-scoring hub, if exact Jaccard similarity confirms it."""
    signatures = sketches.select("doc_id", "signature")
    signature_matches = F.zip_with(
        "signature", "hub_signature", lambda doc_hash, hub_hash: doc_hash == hub_hash
    )
    # Cap the score so near-certain matches tie and the smallest hub id wins, keeping trees shallow.
    hub_score = F.least("agreement", F.lit(minhash.agreement(1.5)))
    candidate_edges = materialize(
        bucket_members.filter("least < doc_id")
        .selectExpr("doc_id AS node", "least AS parent")
        .distinct()
        .join(signatures.toDF("node", "signature"), "node")
        .join(signatures.toDF("parent", "hub_signature"), "parent")
        .withColumn("agreement", F.size(F.array_remove(signature_matches, False)))
        .filter(F.col("agreement") >= minhash.least_agreement)
        .groupBy("node")
        .agg(F.min_by("parent", F.struct(-hub_score, "parent")).alias("parent"))
    )
    hub_sets = sets.toDF("parent", "theirs").join(
        candidate_edges.lookup, "parent", "left_semi"
    )
    pairs = (
        sets.toDF("node", "ours")
        .join(candidate_edges.lookup, "node")
        .join(hub_sets, "parent")
    )
    shingle_cols = F.array_intersect("ours", "theirs"), "ours", "theirs"
    return pairs.filter(
        minhash.links(*(F.size(shingles).cast("long") for shingles in shingle_cols))
    )


def _find_cross_group_candidates(
    unresolved_members: DataFrame, sets: DataFrame, minhash: MinHash
) -> StoredTable:
    """Return doc_id, group, n_shingles and is_aloof for documents that may match another group.

    A cross-group match requires `percent` percent of the document's shingles to occur outside its
    group. is_aloof flags low-overlap documents, which would not match a document of equal size even
    if it shared all of those shingles. Two documents share at most the mean of their cross-group
    shingle counts, so two low-overlap documents never match.
    """
    docs = sets.join(
        materialize(unresolved_members.select("doc_id", "group").distinct()).lookup,
        "doc_id",
    )
    group_shingles = docs.select(
        "group", F.explode("shingles").alias("shingle")
    ).distinct()
    shingle_frequencies = group_shingles.groupBy("shingle").agg(
        F.min("group").alias("group"), F.count("*").alias("n")
    )
    exclusive_deltas = shingle_frequencies.filter("n = 1").selectExpr(
        "group", "-1 AS n"
    )
    count_deltas = group_shingles.selectExpr("group", "1 AS n").union(exclusive_deltas)
    shared_counts = count_deltas.groupBy("group").agg(F.sum("n").alias("n_elsewhere"))
    n_shingles = F.col("n_shingles")
    n_shared = F.col("n_elsewhere")
    return materialize(
        docs.select(
            "doc_id", "group", F.size("shingles").cast("long").alias("n_shingles")
        )
        .join(materialize(shared_counts).lookup, "group")
        .filter(100 * n_shared >= minhash.percent * n_shingles)
        .withColumn("is_aloof", ~minhash.links(n_shared, n_shingles, n_shingles))
        .drop("n_elsewhere")
    )


def _assign_blocks(docs: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each document a block within its area and a range of blocks to compare against.

    The first blocks hold the core: the area's largest group that is not entirely low-overlap
    (is_aloof). The last blocks hold the low-overlap documents outside the core. Neither category is
    compared with itself. An area without a core has no matches.
    """
    doc_load = F.greatest("n_shingles", F.lit(_MIN_LOAD))
    group_loads = docs.groupBy("area", "group").agg(
        F.sum(doc_load).alias("load"),
        F.sum(doc_load * F.col("is_aloof").cast("int")).alias("aloof"),
    )
    core = F.max(
        F.when(F.col("aloof") < F.col("load"), F.struct("load", "aloof", "group"))
    )
    low_overlap_load = F.sum("aloof") - core.aloof
    loads = {
        "n_core": core.load,
        "n_rest": F.sum("load") - core.load - low_overlap_load,
        "n_aloof": low_overlap_load,
    }
    block_counts = (
        F.ceil(total / block_shingles).alias(name) for name, total in loads.items()
    )
    areas = group_loads.groupBy("area").agg(core.group.alias("core"), *block_counts)
    return docs.join(
        materialize(areas.filter("n_rest + n_aloof > 0")).lookup, "area"
    ).selectExpr(
        "doc_id",
        "group",
        "area",
        """CASE WHEN group = core THEN pmod(hash(doc_id), n_core)
                WHEN is_aloof THEN n_core + n_rest + pmod(hash(doc_id), n_aloof)
                ELSE n_core + pmod(hash(doc_id), n_rest) END AS block""",
        "IF(group = core, n_core, 0) AS first_partner",
        "n_core + n_rest + IF(is_aloof AND group != core, 0, n_aloof) - 1 AS last_partner",
    )


def _block_links(
    blocks: StoredTable, sketches: DataFrame, sets: DataFrame, minhash: MinHash
) -> DataFrame:
    def compare_block_pair(block_pair: pa.Table) -> pa.Table:
        with memory_returned():
            return minhash.compare_blocks(block_pair)

    docs = sketches.join(blocks.lookup, "doc_id").join(
        sets.join(blocks.lookup, "doc_id", "left_semi"), "doc_id"
    )
    return (
        docs.withColumn(
            "partner", F.explode(F.sequence("first_partner", "last_partner"))
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .groupBy("area", "low", "high")
        .applyInArrow(compare_block_pair, "node long, parent long")
    )
