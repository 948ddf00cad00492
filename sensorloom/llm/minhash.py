"""Shingle sets, their MinHash sketches, and the comparison of two blocks of them in one task."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sensorloom.llm.arrays import (
    flatten_lists,
    from_matrix,
    parent_indices,
    to_list_array,
    to_matrix,
    to_struct_array,
)
from sensorloom.llm.texts import Words, ngrams

SKETCH_SCHEMA = "struct<n_shingles:bigint,fingerprint:binary,signature:array<tinyint>,bands:array<bigint>>"


@dataclass(frozen=True)
class MinHash:
    """What counts as a near duplicate, and how candidates for that are found.

    Two sets are linked when their intersection has at least `percent` of the size of their union.
    With the defaults, a pair at exactly 75% fails to become a candidate six times in a million, and
    one at 80% five times in a hundred million. Shingles are compared by 64-bit hashes.
    """

    shingle_words: int = 5
    percent: int = 75
    n_bands: int = 32
    band_rows: int = 4
    seed: int = 0

    @property
    def n_hashes(self) -> int:
        """The length of a signature."""
        return self.n_bands * self.band_rows

    def agreement(self, deviations: float) -> int:
        """How many minima a pair at the threshold shares, so many deviations from the mean."""
        share = self.percent / 100
        spread = math.sqrt(self.n_hashes * share * (1 - share))
        return math.floor(self.n_hashes * share + deviations * spread)

    @property
    def least_agreement(self) -> int:
        """The number of equal minima below which a candidate is not worth confirming."""
        return self.agreement(-5.5)

    def links(self, n_shared, size, other_size):
        """Whether sets of these sizes are linked. Takes columns as well as arrays."""
        return 100 * n_shared >= self.percent * (size + other_size - n_shared)

    def shingle_sets(self, texts: pa.Array) -> pa.ListArray:
        """The distinct shingle hashes of each text."""
        shingles, offsets = self._sets(texts)
        return to_list_array(shingles.view(np.int64), offsets)

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """A `SKETCH` of each text. Equal sets, and only those, have equal fingerprints.

        Bands are hashed from whole minima. The signature keeps one byte of each, which can only
        overstate an agreement.
        """
        shingles, offsets = self._sets(texts)
        sizes = np.diff(offsets)
        random = np.random.default_rng(self.seed)
        keys = (shingles >> 32).astype(np.uint32)
        firsts = offsets[:-1][sizes > 0]

        # Multiply-add-shift hashing: x -> (a * x + b) mod 2**32 with an odd a, ordered by top bits.
        minima = np.zeros((len(texts), self.n_hashes), np.uint32)
        hashed = np.empty_like(keys)
        for number, (a, b) in enumerate(
            random.integers(0, 2**32, (self.n_hashes, 2), np.uint32)
        ):
            np.add(np.multiply(keys, a | 1, out=hashed), b, out=hashed)
            minima[sizes > 0, number] = np.minimum.reduceat(hashed, firsts)

        mixed = minima * (random.integers(0, 2**64, self.n_hashes, np.uint64) | 1)
        bands = mixed.reshape(len(texts), self.n_bands, self.band_rows).sum(axis=2)
        sets = (shingles[start:end] for start, end in pairwise(offsets))
        return to_struct_array(
            n_shingles=sizes,
            fingerprint=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            signature=from_matrix(minima.astype(np.int8)),
            bands=from_matrix(bands.view(np.int64)),
        )

    def compare_blocks(self, docs: pa.Table) -> pa.Table:
        """Links (node, parent) that join all groups with near duplicates across two blocks.

        `docs` has block, group, signature, bands and shingles. A single block is compared with
        itself. Groups merge as links are found, so there are fewer links than documents.
        """
        docs = docs.sort_by("block")
        blocks = docs["block"].to_numpy()
        groups = docs["group"].to_numpy().copy()
        signatures = to_matrix(docs["signature"])
        bands = to_matrix(docs["bands"])
        shingles, offsets = flatten_lists(docs["shingles"])
        sizes = np.diff(offsets)
        bitsets = _build_bitsets(shingles, offsets)

        n_first = np.count_nonzero(blocks == blocks[0])
        nodes, parents = [], []
        for row in range(n_first):
            others = np.arange(row + 1 if n_first == len(docs) else n_first, len(docs))
            others = others[groups[others] != groups[row]]
            others = others[(bands[others] == bands[row]).any(axis=1)]
            agreement = np.count_nonzero(signatures[others] == signatures[row], axis=1)
            others = others[agreement >= self.least_agreement]
            n_shared = np.bitwise_count(bitsets[others] & bitsets[row]).sum(
                axis=1, dtype=np.int64
            )
            linked = others[self.links(n_shared, sizes[row], sizes[others])]
            if len(linked):
                least, *merged = np.unique(groups[np.append(linked, row)]).tolist()
                groups[np.isin(groups, merged)] = least
                nodes += merged
                parents += [least] * len(merged)
        return pa.table(
            {"node": np.array(nodes, np.int64), "parent": np.array(parents, np.int64)}
        )

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.split(pc.ascii_lower(texts))
        shingles, offsets = ngrams(words.hashes(), words.offsets, self.shingle_words)
        for start, end in pairwise(offsets):
            shingles[start:end].sort()
        repeats = np.flatnonzero(shingles[1:] == shingles[:-1]) + 1
        repeats = repeats[~np.isin(repeats, offsets)]
        return np.delete(shingles, repeats), offsets - np.searchsorted(repeats, offsets)


def _build_bitsets(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of bits per set, over the shingles that at least two of the sets hold."""
    _, codes, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = counts[codes] > 1
    bits = (np.cumsum(counts > 1) - 1)[codes[is_shared]].astype(np.uint64)
    bitsets = np.zeros(
        (len(offsets) - 1, np.count_nonzero(counts > 1) // 64 + 1), np.uint64
    )
    np.bitwise_or.at(
        bitsets, (parent_indices(offsets)[is_shared], bits // 64), 1 << bits % 64
    )
    return bitsets
