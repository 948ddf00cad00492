"""Tokenize texts in cached pieces, giving the same ids as whole-text encoding at much lower cost.

BPE tokenizers split their input into pre-tokens that never extend from a word into the whitespace
or punctuation after it. A text can therefore be split at those boundaries, and each piece encoded
independently and cached. Most pieces in any text are cache hits.
"""

import re
import struct
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from sensorloom.llm.arrays import lengths_to_offsets, to_list_array
from sensorloom.llm.texts import Words, utf8_bytes

MAX_REMEMBERED_PIECES = 1_200_000

# Latin-1 letters. Normalisation never combines them with, or converts them to, anything else.
_PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_PIECE = re.compile(rf"(\n?)( ?[{_PLAIN_LETTERS}]+)")
_PROBE_TEXT = "It's  2 o'clock,\n\n  isn't it?!\nCafé Über\n alles  ΟΔΟΣ.\n\te.g.  \n"

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_IS_CLOSING_MARK = np.isin(np.arange(256), list(b".,;:!?"))
# Matches the second-to-last UTF-8 byte of all non-ASCII whitespace, and of some other characters.
_MAY_BE_WIDE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])
_IS_LETTER = np.isin(np.arange(256), list(_PLAIN_LETTERS.encode("ascii", "ignore")))


def cut(texts: pa.Array) -> Words:
    """Split texts losslessly into pieces. Each boundary depends only on two adjacent characters."""
    data, offsets = utf8_bytes(texts)
    positions = np.flatnonzero((_IS_SPACE | _IS_CLOSING_MARK).take(data[1:])) + 1
    prev_byte = data[positions - 1]
    second_prev_byte = data[positions - 2]
    ends_word = (prev_byte > ord(" ")) & (
        (prev_byte < 0x80) | ~_MAY_BE_WIDE_SPACE[second_prev_byte]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = np.where(
        _IS_SPACE[data[positions]], ends_word, _IS_LETTER[prev_byte]
    )
    is_boundary[offsets] = True

    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    pieces = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    encoded = pieces.dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


@dataclass(frozen=True)
class EncodedTexts:
    """Texts split into `pieces`, with the packed token `ids` of each distinct piece."""

    pieces: Words
    ids: pa.BinaryArray

    def per_text(self) -> list[bytes]:
        """Return the concatenated packed token ids for each text."""
        ids_by_text = to_list_array(
            self.ids.take(self.pieces.codes), self.pieces.offsets
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()


class PieceEncoder:
    """Caching encoder for a `tokenizers` file, which is read once and sent to the executors.

    Token ids are packed as little-endian unsigned integers of `width` bytes. No special tokens are
    added, but a special token that appears literally in a text is encoded as that token.
    """

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        packer = _Packer(self._definition)
        if not packer.works_on_pieces():
            raise ValueError(f"{tokenizer_file} cannot be applied word by word")
        self.width = packer.width

    def encode(self, texts: pa.Array) -> EncodedTexts:
        """Split the texts into pieces and encode them, running the tokenizer only on cache misses."""
        (packer, cache), pieces = self._in_worker, cut(texts)
        hashes = pieces.vocabulary_hashes()
        distinct_pieces = pieces.vocabulary.cast(pa.binary())
        ids = cache.recall(distinct_pieces, hashes)
        uncached_pieces = distinct_pieces.filter(ids.is_null()).to_numpy(
            zero_copy_only=False
        )
        new_ids = [packer.pack(piece.decode()) for piece in uncached_pieces]
        cache.remember(
            uncached_pieces,
            hashes[ids.is_null().to_numpy(zero_copy_only=False)],
            new_ids,
        )
        ids = pc.replace_with_mask(ids, ids.is_null(), pa.array(new_ids, pa.binary()))
        return EncodedTexts(pieces, ids)

    @cached_property
    def _in_worker(self) -> tuple["_Packer", "_Memory"]:
        return _Packer(self._definition), _Memory(MAX_REMEMBERED_PIECES)


class _Packer:
    """Tokenizes a single piece and packs its token ids into bytes.

    A word of Latin-1 letters is a single pre-token whose characters are mapped independently. A
    translation table built from the tokenizer lets such words go directly to the BPE model, which
    takes less than half the time.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._code = "H" if self._tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.width = struct.calcsize(f"<{self._code}")
        self._model, self._line_break = self._tokenizer.model, self._ids("\n")
        self._spellings = {
            ord(letter): self._spell(letter) for letter in _PLAIN_LETTERS
        }
        self._spellings[ord(" ")] = self._spell(" a").removesuffix(self._spell("a"))

    def pack(self, piece: str) -> bytes:
        if plain_match := _PLAIN_PIECE.fullmatch(piece):
            tokens = self._model.tokenize(plain_match[2].translate(self._spellings))
            ids = self._line_break * len(plain_match[1]) + [
                token.id for token in tokens
            ]
        else:
            ids = self._ids(piece)
        return struct.pack(f"<{len(ids)}{self._code}", *ids)

    def works_on_pieces(self) -> bool:
        """Return whether the tokenizer supports piecewise encoding.

        No added token may span multiple pieces, strip trailing whitespace or match `_PLAIN_PIECE`,
        and a sample text must produce the same ids whether encoded piecewise or whole.
        """
        for token in self._tokenizer.get_added_tokens_decoder().values():
            is_split = len(cut(pa.array([token.content])).codes) > 1
            if is_split or token.rstrip or _PLAIN_PIECE.fullmatch(token.content):
                return False
        probe = cut(pa.array([_PROBE_TEXT]))
        pieces = probe.vocabulary.take(probe.codes).to_pylist()
        return b"".join(map(self.pack, pieces)) == self.pack(_PROBE_TEXT)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _spell(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        if pre_tokenizer is not None:
            text = "".join(
                pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(text)
            )
        return text


class _Memory:
    """Token id cache for up to `capacity` recent pieces, at about 50 bytes each (1/3 of a dict).

    Pieces and their ids are interleaved in one buffer, and each hash slot points to the most recent
    piece that maps to it. The first pair is reserved for the empty piece. When the buffer is full,
    all other entries are evicted.
    """

    def __init__(self, capacity: int):
        self._data = np.zeros(24 * capacity, np.uint8)
        self._offsets = np.zeros(2 * capacity + 1, np.int32)
        self._slots = np.zeros(4 * capacity, np.int32)
        self._n_entries = 2

    def recall(self, pieces: pa.BinaryArray, hashes: np.ndarray) -> pa.BinaryArray:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        entries = pa.Array.from_buffers(pa.binary(), self._n_entries, buffers)
        entry_indices = self._slots[hashes % len(self._slots)]
        return pc.if_else(
            pc.equal(entries.take(entry_indices), pieces),
            entries.take(entry_indices + 1),
            None,
        )

    def remember(
        self, pieces: np.ndarray, hashes: np.ndarray, ids: list[bytes]
    ) -> None:
        entries = list(chain.from_iterable(zip(pieces, ids, strict=True)))
        start = self._n_entries
        end = self._n_entries + len(entries)
        offsets = self._offsets[start] + lengths_to_offsets(
            np.fromiter(map(len, entries), np.int64)
        )
        if end >= len(self._offsets) or offsets[-1] > len(self._data):
            self._slots[:], self._n_entries = 0, 2
            return
        self._data[offsets[0] : offsets[-1]] = np.frombuffer(
            b"".join(entries), np.uint8
        )
        self._offsets[start : end + 1], self._n_entries = offsets, end
        self._slots[hashes % len(self._slots)] = np.arange(start, end, 2)
