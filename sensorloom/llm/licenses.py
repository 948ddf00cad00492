"""Detect licence texts and notices anywhere in a document using Dice similarity on word bigrams.

For bigram multisets A and B, Dice is 2|A ∩ B| / (|A| + |B|). Reaching a threshold t requires at
least |B| t / (2 - t) shared bigrams and |A| <= |B| (2 - t) / t. The first bound prunes nearly every
template at the document level, and the second limits the passages scored for the remaining ones.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from sensorloom.llm.arrays import HashIndex, parent_indices, iter_runs
from sensorloom.llm.license_texts import default_templates
from sensorloom.llm.scratch import share
from sensorloom.llm.texts import Words, ngrams, normalise_texts, apply_text_udf

MIN_DICE = 0.85

_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "dice": pa.float64(),
            "first_word": pa.int64(),
            "last_word": pa.int64(),
        }
    )
)


def with_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    least_dice: float = MIN_DICE,
    output_col: str = "licenses",
) -> DataFrame:
    """Add a column of the passages that match `templates`, given as (licence, text) pairs.

    Each match has license, dice, first_word and last_word. Texts are lowercased and stripped of
    punctuation, and word positions are zero-based in the normalised text. Matches are ranked by
    shared minus unshared bigrams, highest first, with ties broken by position and then template
    order. Matches that overlap a higher-ranked one are dropped. Null and empty texts have no
    matches, and long texts are not truncated. Every input row is preserved, including duplicates.
    `output_col` is overwritten if it already exists.
    """
    if not 0 < least_dice <= 1:
        raise ValueError("least_dice must be above 0 and at most 1")
    scanner = LicenseScanner(
        default_templates() if templates is None else templates, least_dice
    )
    shared_scanner = share(docs.sparkSession, scanner)
    return_type = from_arrow_type(_MATCHES_TYPE).simpleString()
    return docs.withColumn(
        output_col,
        apply_text_udf(lambda texts: shared_scanner.value.scan(texts), return_type),
    )


class _Match(NamedTuple):
    """A passage that matches a template. Fields are ordered so that the best match sorts first."""

    weakness: int
    first_word: int
    template: int
    last_word: int
    dice: float


class LicenseScanner:
    """Licence matcher backed by an inverted index from bigrams to templates and counts."""

    def __init__(self, templates: Sequence[tuple[str, str]], least_dice: float):
        bigrams, offsets = _bigrams(
            pa.array([text for _, text in templates], pa.string())
        )
        postings = np.column_stack([bigrams.view(np.int64), parent_indices(offsets)])
        entries, self._entry_counts = np.unique(postings, axis=0, return_counts=True)
        self._index = HashIndex(entries[:, 0].view(np.uint64))
        self._entry_templates = entries[:, 1]
        self._licenses = [name for name, _ in templates]
        self._sizes = np.diff(offsets)
        self._least_dice = least_dice
        # Subtract an epsilon from the minimum overlap ratio so rounding never prunes a valid match.
        self._least_share = least_dice / (2 - least_dice) - 1e-9

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the licence matches for each text."""
        matches_by_text = [[] for _ in range(len(texts))]
        for text_idx, template_idx, positions, prev_positions in self.candidates(texts):
            matches_by_text[text_idx] += self._passages(
                template_idx, positions, prev_positions
            )
        return pa.array(
            [self._strongest(matches) for matches in matches_by_text], _MATCHES_TYPE
        )

    def candidates(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield each (text, template) pair with enough overlap, and its shared bigram positions.

        A bigram that occurs n times in the template counts at most n times in a passage. To enforce
        this cap, each position is paired with that of the bigram's nth previous occurrence, or a
        negative value if there is none.
        """
        bigrams, offsets = _bigrams(texts)
        positions, entries = self._index.join(bigrams)
        entry_order = np.argsort(entries, kind="stable")
        positions = positions[entry_order]
        entries = entries[entry_order]
        prev_indices = np.arange(len(entries)) - self._entry_counts[entries]
        has_prev = (prev_indices >= 0) & (entries[prev_indices.clip(0)] == entries)
        text_indices = np.searchsorted(offsets, positions, "right") - 1
        prev_positions = (
            np.where(has_prev, positions[prev_indices.clip(0)], -1)
            - offsets[text_indices]
        )
        positions = positions - offsets[text_indices]
        template_indices = self._entry_templates[entries]

        _, pair_ids = np.unique(
            text_indices * len(self._sizes) + template_indices, return_inverse=True
        )
        n_shared = np.bincount(pair_ids, prev_positions < 0)[pair_ids]
        hits = np.flatnonzero(
            n_shared >= self._least_share * self._sizes[template_indices]
        )
        hits = hits[np.lexsort((positions[hits], pair_ids[hits]))]
        for pair_run in iter_runs(pair_ids[hits]):
            rows = hits[pair_run]
            yield text_indices[rows[0]], template_indices[rows[0]], positions[
                rows
            ], prev_positions[rows]

    def _passages(
        self, template_idx: int, positions: np.ndarray, prev_positions: np.ndarray
    ) -> Iterator[_Match]:
        """Yield the best passage starting at each shared bigram, if it meets the Dice threshold."""
        template_size = self._sizes[template_idx]
        window_ends = np.searchsorted(
            positions, positions + template_size / self._least_share
        )
        for start_idx in np.flatnonzero(
            window_ends - np.arange(len(window_ends))
            >= self._least_share * template_size
        ):
            start_pos = positions[start_idx]
            window = slice(start_idx, window_ends[start_idx])
            n_shared = np.cumsum(prev_positions[window] < start_pos)
            n_total = positions[window] - start_pos + 1 + template_size
            best_idx = np.argmax(dice := 2 * n_shared / n_total)
            if dice[best_idx] >= self._least_dice:
                cost = n_total[best_idx] - 3 * n_shared[best_idx]
                yield _Match(
                    cost,
                    start_pos,
                    template_idx,
                    positions[start_idx + best_idx] + 1,
                    dice[best_idx],
                )

    def _strongest(self, matches: list[_Match]) -> list[tuple]:
        selected, covered_positions = [], set()
        for _, first_word, template_idx, last_word, dice in sorted(matches):
            if covered_positions.isdisjoint(span := range(first_word, last_word + 1)):
                covered_positions.update(span)
                selected.append(
                    (self._licenses[template_idx], dice, first_word, last_word)
                )
        return selected


def _bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.split(normalise_texts(texts))
    normalised_vocab = pc.replace_substring(words.vocabulary, "licence", "license")
    return ngrams(
        Words(normalised_vocab, words.codes, words.offsets).hashes(), words.offsets, 2
    )
