"""Incrementally update token counts after edits, without re-encoding the full text.

Each document stores a segment tree in its token_tree column. A leaf represents a run of pre-token
pieces, and each node holds the character and token counts of its subtree. An edit locates the
affected leaves by character offset, re-encodes only those, and updates their ancestors' sums.
"""

from dataclasses import dataclass
from itertools import compress, islice, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from sensorloom.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from sensorloom.llm.pretokens import PieceEncoder
from sensorloom.llm.scratch import share
from sensorloom.llm.texts import apply_text_udf

EDITS_SCHEMA = "array<struct<start:bigint,n_deleted:bigint,inserted:string>>"
PIECES_PER_LEAF = 32

_TREE_TYPE = pa.struct({"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())})
_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "token_tree": _TREE_TYPE,
        "n_tokens_before": pa.int64(),
        "n_tokens": pa.int64(),
        "n_chars_reencoded": pa.int64(),
    }
)

# (character count, token count) for a run of pieces.
Leaf = tuple[int, int]


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace n_tokens and token_tree, encoding each text in full without truncation.

    Null or empty texts have zero tokens. Returns one row per input row, including duplicates.
    """
    result = _edit_and_count_tokens(docs, tokenizer_file, F.lit(None), F.lit(None))
    return _with_fields(docs, result, ["token_tree", "n_tokens"])


def apply_edits(docs: DataFrame, edits: Column, tokenizer_file: str) -> DataFrame:
    """Apply edits to each text and update its token_tree.

    `edits` has the type `EDITS_SCHEMA`. Edits are applied in order, each replacing n_deleted
    characters from the 0-based start with the inserted text. Out-of-range positions are clamped to
    the text. Null edits are no-ops, and null fields and texts default to 0 or ''. Adds or replaces
    n_tokens_before, n_tokens and n_chars_reencoded. Returns one row per input row, including
    duplicates.

    A stored tree must come from the same tokenizer and text. If the tree is missing or does not
    match the text length, it is rebuilt before the edits are applied.
    """
    has_trees = (
        "token_tree",
        from_arrow_type(_TREE_TYPE).simpleString(),
    ) in docs.dtypes
    trees = F.col("token_tree") if has_trees else F.lit(None)
    return _with_fields(
        docs,
        _edit_and_count_tokens(docs, tokenizer_file, trees, edits),
        _RESULT_TYPE.names,
    )


@dataclass
class TokenTree:
    """Segment tree of sums in heap order: node 1 is the root, and node n has children 2n and 2n + 1."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: list[Leaf]) -> "TokenTree":
        """Build a tree from `leaves`, padded with empty leaves to a power of two."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        chars, tokens = map(list, zip(*[(0, 0)] * width, *_pad_leaves(leaves, width)))
        for node in reversed(range(1, width)):
            chars[node] = chars[2 * node] + chars[2 * node + 1]
            tokens[node] = tokens[2 * node] + tokens[2 * node + 1]
        return cls(chars, tokens)

    def locate(self, position: int) -> tuple[int, int]:
        """Return the leaf containing `position` (clamped to the text) and the leaf's start offset."""
        node = 1
        start = 0
        position = min(max(position, 0), self.chars[1] - 1)
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def replace(self, first: int, last: int, leaves: list[Leaf]) -> None:
        """Replace leaf nodes `first` to `last` (inclusive) with `leaves`."""
        if len(leaves) > last - first + 1:
            nodes = list(zip(self.chars, self.tokens))
            spliced = [*nodes[len(nodes) // 2 : first], *leaves, *nodes[last + 1 :]]
            rebuilt = TokenTree.over([leaf for leaf in spliced if leaf[0]])
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens
            return
        for node, (n_chars, n_tokens) in enumerate(
            _pad_leaves(leaves, last - first + 1), first
        ):
            char_delta = n_chars - self.chars[node]
            token_delta = n_tokens - self.tokens[node]
            while node:
                self.chars[node] += char_delta
                self.tokens[node] += token_delta
                node //= 2


def _edit_and_count_tokens(
    docs: DataFrame, tokenizer_file: str, trees: Column, edits: Column
) -> Column:
    encoder_bc = share(docs.sparkSession, PieceEncoder(tokenizer_file))

    def process_chunk(*columns: pa.Array) -> pa.Array:
        return pa.array(
            _apply_batch_edits(encoder_bc.value, *(c.to_pylist() for c in columns)),
            _RESULT_TYPE,
        )

    udf_args = trees.cast(from_arrow_type(_TREE_TYPE)), edits.cast(EDITS_SCHEMA)
    return apply_text_udf(
        process_chunk, from_arrow_type(_RESULT_TYPE).simpleString(), *udf_args
    )


def _with_fields(
    docs: DataFrame, struct_col: Column, field_names: list[str]
) -> DataFrame:
    """Expand struct fields into columns, staging the struct in token_tree to avoid name collisions."""
    fields = {name: F.col("token_tree")[name] for name in field_names}
    return docs.withColumn("token_tree", struct_col).withColumns(fields)


@dataclass
class _Document:
    """Mutable text and token tree for a document. The two can be out of sync during an edit."""

    text: str
    tree: TokenTree
    n_reencoded: int = 0
    touched: tuple[int, int] = (1, 1)

    def edit(
        self, start: int | None, n_deleted: int | None, inserted: str | None
    ) -> str:
        """Edit the text, record the affected leaves in `touched` and return the region to re-encode."""
        text, tree = self.text, self.tree
        start = min(max(start or 0, 0), len(text))
        end = min(start + max(n_deleted or 0, 0), len(text))
        # A piece boundary depends only on the two adjacent characters, so including one character
        # of context on each side keeps the region's outer boundaries valid.
        (first_leaf, left), (last_leaf, last_start) = tree.locate(
            start - 1
        ), tree.locate(end)
        right = last_start + tree.chars[last_leaf]
        region = text[left:start] + (inserted or "") + text[end:right]
        self.text, self.touched = text[:left] + region + text[right:], (
            first_leaf,
            last_leaf,
        )
        self.n_reencoded += len(region)
        return region


def _apply_batch_edits(
    encoder: PieceEncoder, texts: list[str], saved: list, edits: list
) -> list[tuple]:
    """Apply edits in rounds of one per document, so each round's regions are encoded in one batch."""
    trees = list(map(_load_tree_if_valid, texts, saved))
    new_leaves = iter(
        _build_leaves(encoder, [text for text, tree in zip(texts, trees) if not tree])
    )
    docs = [
        _Document(text, tree or TokenTree.over(next(new_leaves)))
        for text, tree in zip(texts, trees)
    ]
    counts_before = [doc.tree.tokens[1] for doc in docs]

    for round_edits in zip_longest(*(doc_edits or [] for doc_edits in edits)):
        edited_docs = list(compress(docs, round_edits))
        regions = [
            doc.edit(**edit)
            for doc, edit in zip(edited_docs, filter(None, round_edits))
        ]
        for doc, leaves in zip(edited_docs, _build_leaves(encoder, regions)):
            doc.tree.replace(*doc.touched, leaves)
    return [
        (doc.text, vars(doc.tree), n_before, doc.tree.tokens[1], doc.n_reencoded)
        for doc, n_before in zip(docs, counts_before)
    ]


def _load_tree_if_valid(text: str, saved: dict | None) -> TokenTree | None:
    is_valid = saved and saved["tokens"] and (saved["chars"] or [])[1:2] == [len(text)]
    return TokenTree(**saved) if is_valid else None


def _build_leaves(encoder: PieceEncoder, texts: list[str]) -> list[list[Leaf]]:
    """Divide each text's pieces evenly into leaves. A leaf splits only at twice `PIECES_PER_LEAF`."""
    encoded = encoder.encode(pa.array(texts, pa.string()))
    pieces = encoded.pieces
    n_pieces = np.diff(encoded.pieces.offsets)
    n_leaves = np.maximum(n_pieces // PIECES_PER_LEAF, 1)
    text_idx = parent_indices(lengths_to_offsets(n_leaves))
    leaf_idx = concat_ranges(0 * n_leaves, n_leaves)
    leaf_starts = (
        pieces.offsets[text_idx] + n_pieces[text_idx] * leaf_idx // n_leaves[text_idx]
    )

    def sum_per_leaf(sizes: np.ndarray) -> list[int]:
        prefix_sums = lengths_to_offsets(sizes[pieces.codes])
        return np.diff(prefix_sums[leaf_starts], append=prefix_sums[-1]).tolist()

    char_counts = sum_per_leaf(pc.utf8_length(pieces.vocabulary).to_numpy())
    token_counts = sum_per_leaf(
        pc.binary_length(encoded.ids).to_numpy() // encoder.width
    )
    leaves = zip(char_counts, token_counts)
    return [list(islice(leaves, n)) for n in n_leaves.tolist()]


def _pad_leaves(leaves: list[Leaf], width: int) -> list[Leaf]:
    return leaves + [(0, 0)] * (width - len(leaves))
