"""Restore words obfuscated with leetspeak, spacing or repeated letters.

Obfuscation is modelled as a noisy channel. Each run of identical characters has a few weighted
candidate decodings, which form a lattice. Viterbi decoding finds the most likely path under the
channel costs and a character 4-gram model of the corpus. Words with no sign of obfuscation are left
unchanged, except for short fragments that score better when merged with their neighbours.
"""

import math
import re
from collections.abc import Iterator
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sensorloom.llm.arrays import lengths_to_offsets, to_list_array
from sensorloom.llm.texts import Batches, Words, map_texts, sanitize_text

Candidates = tuple[tuple[str, float], ...]

ORDER = 4
# The word boundary, a to z, and five buckets for letters from other alphabets.
N_SYMBOLS = 32

# Common leetspeak substitutions, mapped to the letters they can represent.
LEET = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}

# Noisy channel edit costs, as negative log probabilities.
_LEET_COST = 1.0
_STRETCH_COST = 3.0
_DOUBLING_COST = 6.0
_FILLER_COST = 0.5
_SPACED_BREAK_COST = 3.0
_CHUNKING_COST = 6.0
_UNEXPLAINED_COST = 8.0
# Per-digit cost of interpreting a number literally.
_DIGIT_COST = math.log(10)
# A doubled letter is flagged when its language model cost exceeds this threshold.
_ODD_DOUBLE_COST = 7.0

_SMOOTHING = 32.0
_MIN_SPACED_LETTERS = 3
_FRAGMENT_LETTERS = 3
_MAX_RUN_LETTERS = 3
_MAX_SPELLINGS = 25
_MAX_CACHED_CHARS = 2_000_000
# A leading exclamation mark is not stripped because it may represent a letter.
_LEADING_PUNCTUATION = ".,;:?*\"'()[]"
_TRAILING_PUNCTUATION = _LEADING_PUNCTUATION + "!"
_LEET_CHARS = re.escape("".join(LEET))
_MIXED_WORD_PATTERN = rf"\pL[{_LEET_CHARS}]|[{_LEET_CHARS}]\pL|[\pL{_LEET_CHARS}][^\pL\pM{_LEET_CHARS}]+[\pL{_LEET_CHARS}]|^[{_LEET_CHARS}]+$"
_FRAGMENT_PATTERN = rf"^[\pL{_LEET_CHARS}]{{1,{_FRAGMENT_LETTERS}}}$"
_SINGLE_CHAR_PATTERN = rf"^[\"'(]?[\pL{_LEET_CHARS}][.,;:!?\"')]*$"


def _build_symbol_table() -> np.ndarray:
    """Map each code point up to U+FFFF to its model symbol."""
    code_points = np.arange(1 << 16)
    is_letter = np.char.isalpha(code_points.astype(np.uint32).view("U1"))
    table = np.where(is_letter, 27 + code_points % 5, 0).astype(np.uint8)
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return table


_SYMBOLS = _build_symbol_table()


def count_char_ngrams(docs: DataFrame) -> np.ndarray:
    """Count the corpus's `ORDER`-grams of symbols, with one array axis per n-gram position."""

    def count_ngrams(batches: Batches) -> Batches:
        counts = np.zeros(N_SYMBOLS**ORDER, np.int64)
        for batch in batches:
            np.add.at(
                counts,
                _ngram_ids(_SYMBOLS[_code_points(pc.utf8_lower(batch["text"]))]),
                1,
            )
        yield pa.record_batch({"gram": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = map_texts(
        docs.select(sanitize_text().alias("text")), count_ngrams, "gram long, n long"
    )
    ngram_ids, totals = partial_counts.groupBy("gram").sum("n").toArrow().columns
    counts = np.zeros(N_SYMBOLS**ORDER)
    counts[ngram_ids.to_numpy()] = totals.to_numpy()
    return counts.reshape([N_SYMBOLS] * ORDER)


class TextRestorer:
    """Viterbi decoder backed by a character n-gram model with interpolated smoothing."""

    def __init__(self, ngram_counts: np.ndarray):
        # self._costs[n] is indexed by n context symbols followed by the next symbol.
        self._costs = []
        probs = np.full(N_SYMBOLS, 1 / N_SYMBOLS)
        for n_context in range(ORDER):
            counts = ngram_counts.sum(axis=tuple(range(ORDER - 1 - n_context)))
            probs = (counts + _SMOOTHING * probs) / (
                counts.sum(-1, keepdims=True) + _SMOOTHING
            )
            self._costs.append(-np.log(probs).astype(np.float32))
        self._remembered: dict[tuple[str, bool], str] = {}
        self._n_remembered_chars = 0

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lowercase the texts, collapse whitespace and decode obfuscated words."""
        words = Words.split(pc.utf8_lower(texts))
        stripped = _strip_punctuation(words.vocabulary)
        is_obfuscated = pa.array(self._are_disguised(stripped))
        decoded = self._read_all(words.vocabulary.filter(is_obfuscated).to_pylist())
        vocabulary = pc.replace_with_mask(
            words.vocabulary, is_obfuscated, decoded.cast(stripped.type)
        )

        words = self._joined(words, _find_spaced_runs(words), is_chunked=False)
        words = self._joined(words, self._chunked_runs(words), is_chunked=True)
        vocabulary = pa.concat_arrays([vocabulary, words.vocabulary[len(vocabulary) :]])
        word_lists = to_list_array(vocabulary.take(words.codes), words.offsets)
        return pc.binary_join(word_lists, pa.scalar(" ", stripped.type))

    def decode(self, span: str, is_chunked: bool = False) -> str:
        """Return the lowest-cost decoding of a lowercase span."""
        return self._cheapest(span, is_chunked)[0]

    def _cheapest(self, span: str, is_chunked: bool) -> tuple[str, float]:
        # Map each model context to its minimum cost and best path, stored as backpointers.
        paths = {(0,): (0.0, None)}
        for candidates in build_lattice(span, is_chunked):
            next_paths = {}
            for context, (path_cost, path) in paths.items():
                for candidate, channel_cost in candidates:
                    next_context, model_cost = self.extend(context, candidate)
                    cost = path_cost + channel_cost + model_cost
                    if (
                        next_context not in next_paths
                        or cost < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = cost, (candidate, path)
            paths = next_paths
        (cost, path), backtrace = paths[0,], []
        while path:
            candidate, path = path
            backtrace.append(candidate)
        return " ".join("".join(reversed(backtrace)).split()), cost

    def extend(
        self, context: tuple[int, ...], letters: str
    ) -> tuple[tuple[int, ...], float]:
        """Return the context after `letters` and their cost. A word boundary resets the context."""
        cost = 0.0
        for letter in letters:
            symbol = _SYMBOLS.item(min(ord(letter), 0xFFFF))
            if symbol or context != (0,):
                cost += self._costs[len(context)].item(*context, symbol)
                context = (*context, symbol)[1 - ORDER :] if symbol else (0,)
        return context, cost

    def _are_disguised(self, words: pa.Array) -> np.ndarray:
        """Flag words with leetspeak, embedded separators or unlikely letter repetitions."""
        is_obfuscated = pc.match_substring_regex(words, _MIXED_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        code_points = _code_points(words)
        repeats = (
            np.flatnonzero(
                (code_points[1:] == code_points[:-1]) & (code_points[1:] != ord(" "))
            )
            + 1
        )
        before, letter, after = (
            _SYMBOLS[code_points[repeats + shift]] for shift in (-2, 0, 1)
        )
        costs = self._costs[2]
        cost = np.maximum(costs[before, letter, letter], costs[letter, letter, after])
        is_unlikely = (cost > _ODD_DOUBLE_COST) | (
            code_points[repeats + 1] == code_points[repeats]
        )
        starts = lengths_to_offsets(pc.utf8_length(words).to_numpy() + ORDER - 1)
        is_obfuscated[
            np.searchsorted(starts, repeats[is_unlikely & (letter > 0)], "right") - 1
        ] = True
        return is_obfuscated

    def _chunked_runs(self, words: Words) -> list[np.ndarray]:
        """Return the word positions of each run of short fragments that the decoder might merge."""
        stripped = _strip_punctuation(words.vocabulary)
        is_fragment = pc.and_not(
            pc.match_substring_regex(stripped, _FRAGMENT_PATTERN),
            pc.utf8_is_digit(stripped),
        )
        positions, is_first = _find_word_runs(words, is_fragment)
        has_neighbour = ~(is_first & np.append(is_first[1:], True))
        positions, is_first = positions[has_neighbour], is_first[has_neighbour]

        codes, inverse = np.unique(words.codes[positions], return_inverse=True)
        fragments = np.array(stripped.take(codes).to_pylist(), f"U{_FRAGMENT_LETTERS}")
        code_points = fragments.view(np.uint32).reshape(-1, _FRAGMENT_LETTERS)
        symbols = _SYMBOLS[np.minimum(code_points, 0xFFFF)]
        has_non_letter = ((symbols == 0) & (code_points > 0)).any(axis=1)
        is_candidate = has_non_letter[inverse] | (
            ~is_first & self._might_join(symbols[inverse])
        )
        run_offsets = np.append(np.flatnonzero(is_first), len(positions))
        candidate_runs = np.unique(np.cumsum(is_first)[is_candidate]) - 1
        return [
            positions[run_offsets[run] : run_offsets[run + 1]] for run in candidate_runs
        ]

    def _might_join(self, fragments: np.ndarray) -> np.ndarray:
        """Check whether merging each row of symbols with earlier rows could offset the merge cost.

        A merged word scores better than its fragments only if at least one merge lowers the cost.
        Short words are common in prose, so this bound prunes runs that Viterbi would not change.
        """
        initial_contexts = np.zeros((ORDER - 1, len(fragments)), np.uint8)
        boundary = 0 * fragments[:, 0]
        contexts, split_costs = self._extend_all(initial_contexts, fragments)
        end_costs = self._next_costs(contexts, boundary)
        max_gain = -np.inf
        # Each iteration prepends one more fragment, up to the model's context length.
        for _ in range(ORDER - 1):
            contexts, merged_costs = self._extend_all(
                np.roll(contexts, 1, axis=1), fragments
            )
            end_gain = np.maximum(end_costs - self._next_costs(contexts, boundary), 0)
            max_gain = np.maximum(max_gain, split_costs - merged_costs + end_gain)
        return max_gain + np.roll(end_costs, 1) >= _CHUNKING_COST

    def _extend_all(
        self, contexts: np.ndarray, fragments: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Vectorised `extend` over columns of contexts and rows of symbols, both zero-padded."""
        costs = np.zeros(len(fragments))
        for symbols in fragments.T:
            costs += self._next_costs(contexts, symbols) * (symbols > 0)
            contexts = np.where(
                symbols > 0, np.vstack([contexts[1:], symbols]), contexts
            )
        return contexts, costs

    def _next_costs(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        costs = self._costs[1][0, symbols]
        for n in range(2, ORDER):
            costs = np.where(
                contexts[1 - n] > 0, self._costs[n][(*contexts[-n:], symbols)], costs
            )
        return costs

    def _joined(self, words: Words, runs: list[np.ndarray], is_chunked: bool) -> Words:
        """Replace each run of words with a single new token holding its decoded text."""
        if not runs:
            return words
        codes = words.codes.copy()
        offsets = lengths_to_offsets([len(run) for run in runs])
        positions = np.concatenate(runs)
        string_type = words.vocabulary.type
        fragments = to_list_array(words.vocabulary.take(codes[positions]), offsets)
        spans = pc.binary_join(fragments, pa.scalar(" ", string_type)).to_pylist()
        decoded = self._read_all(spans, is_chunked).cast(string_type)
        codes[positions[offsets[:-1]]] = len(words.vocabulary) + np.arange(len(runs))
        merged = Words(
            pa.concat_arrays([words.vocabulary, decoded]), codes, words.offsets
        )
        return merged.without(np.delete(positions, offsets[:-1]))

    def _read_all(self, spans: list[str], is_chunked: bool = False) -> pa.Array:
        if self._n_remembered_chars > _MAX_CACHED_CHARS:
            self._remembered, self._n_remembered_chars = {}, 0
        for span in spans:
            if (span, is_chunked) not in self._remembered:
                self._remembered[span, is_chunked] = self._read(span, is_chunked)
                self._n_remembered_chars += len(span)
        return pa.array(
            [self._remembered[span, is_chunked] for span in spans], pa.string()
        )

    def _read(self, span: str, is_chunked: bool) -> str:
        """Decode a span, keeping a word with no letters unchanged if it is more likely a literal."""
        stripped = span.lstrip(_LEADING_PUNCTUATION).rstrip(_TRAILING_PUNCTUATION)
        if " " in stripped or any(map(str.isalpha, stripped)):
            return self.decode(stripped, is_chunked)
        decoded, cost = self._cheapest(stripped, is_chunked)
        literal_cost = sum(
            _DIGIT_COST * c.isdigit() + _UNEXPLAINED_COST * (c in "@$")
            for c in stripped
        )
        if re.fullmatch(r"\$[\d.,]+", stripped):
            # Don't penalise the dollar sign in a currency amount.
            literal_cost -= _UNEXPLAINED_COST
        return decoded if cost < literal_cost else span


def build_lattice(span: str, is_chunked: bool = False) -> Iterator[Candidates]:
    """Yield (decoding, cost) candidates for each run of identical characters, then a final boundary.

    A chunked span is a sequence of short fragments, most of which are standalone words.
    """
    special_chars = (
        char for char in set(span) if not char.isalpha() and char not in LEET
    )
    separators = [char for char in special_chars if 3 * span.count(char) > len(span)]
    for character, run in groupby(span):
        length = min(len(list(run)), _MAX_RUN_LETTERS + 1)
        if is_chunked and character == " ":
            yield (" ", 0.0), ("", _CHUNKING_COST)
        else:
            yield _readings(character, length, character in separators)
    yield ((" ", 0.0),)


def _readings(character: str, length: int, is_separator: bool) -> Candidates:
    if is_separator:
        # A separator that appears between all the letters rarely marks a word boundary.
        return (" ", _SPACED_BREAK_COST), ("", 0.0)
    if character.isalpha():
        letters, cost, candidates = character, 0.0, []
    else:
        # A non-letter may also be a literal, which ends the word, or filler between two letters.
        literal_cost = (
            _UNEXPLAINED_COST if character.isdigit() or character in "@$" else 0.0
        )
        letters, cost = LEET.get(character, ""), _LEET_COST
        candidates = [(" ", literal_cost), ("", literal_cost + _FILLER_COST)]
    shortening_cost = _DOUBLING_COST if length == 2 else _STRETCH_COST
    for n_letters in range(1, min(length, _MAX_RUN_LETTERS) + 1):
        spellings = (letter * n_letters for letter in letters)
        if n_letters == length and len(letters) ** length <= _MAX_SPELLINGS:
            # Repeated characters may represent different letters, e.g. "11" for "li".
            spellings = map("".join, product(letters, repeat=length))
        candidates += [
            (text, cost + shortening_cost * (n_letters < length)) for text in spellings
        ]
    return tuple(candidates)


def _find_spaced_runs(words: Words) -> list[np.ndarray]:
    """Return positions of runs of at least `_MIN_SPACED_LETTERS` one-character words in a text."""
    positions, is_first = _find_word_runs(
        words, pc.match_substring_regex(words.vocabulary, _SINGLE_CHAR_PATTERN)
    )
    run_offsets = np.append(np.flatnonzero(is_first), len(positions))
    long_runs = np.flatnonzero(np.diff(run_offsets) >= _MIN_SPACED_LETTERS)
    return [positions[run_offsets[run] : run_offsets[run + 1]] for run in long_runs]


def _find_word_runs(
    words: Words, vocabulary_mask: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the selected words and whether each starts a run within its text."""
    positions = np.flatnonzero(
        vocabulary_mask.to_numpy(zero_copy_only=False)[words.codes]
    )
    return positions, (np.diff(positions, prepend=-2) > 1) | np.isin(
        positions, words.offsets
    )


def _strip_punctuation(words: pa.Array) -> pa.Array:
    return pc.ascii_rtrim(
        pc.ascii_ltrim(words, _LEADING_PUNCTUATION), _TRAILING_PUNCTUATION
    )


def _code_points(texts: pa.Array) -> np.ndarray:
    """Return all texts' code points, clipped to U+FFFF, with `ORDER - 1` spaces around each text."""
    joined = (" " * (ORDER - 1)).join(["", *texts.to_numpy(zero_copy_only=False), ""])
    return np.minimum(np.frombuffer(joined.encode("utf-32-le"), "<i4"), 0xFFFF)


def _ngram_ids(symbols: np.ndarray) -> np.ndarray:
    """Encode each `ORDER`-gram as an integer, skipping those that end in two word boundaries."""
    ids = np.zeros(len(symbols) - ORDER + 1, np.int32)
    for shift in range(ORDER):
        ids *= N_SYMBOLS
        ids += symbols[shift : shift + len(ids)]
    return ids[ids & (N_SYMBOLS**2 - 1) > 0]
