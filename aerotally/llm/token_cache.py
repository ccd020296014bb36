"""Fast encoding of texts with the ``tokenizers`` library.

Both supported kinds of vocabulary split a text at white space before they
merge, so a text's ids are the ids of its pieces in order.  Each distinct piece
of a batch is encoded once, and known pieces are only looked up.  Pieces of
Latin characters are split into words here and their merges left to the
library's BPE model, which spares its alignment bookkeeping; all other pieces
go through its whole encoding.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

from aerotally.llm.words import SEPARATORS, flat, span_hashes

# Pieces kept per Python process, twice: when as many are new, those not used
# since the last such time are forgotten.
MAX_PIECES = 300_000

# Characters that no normalisation changes but for their case.
_LATIN = re.compile(r"[\n -~\xa1-ɏ]*")

# How the two kinds of vocabulary split a piece into words.
_BYTE_LEVEL_WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_WORD_END_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def _byte_characters() -> dict[int, int]:
    """The character that stands for each byte in byte-level vocabularies:
    itself if it is printable, else the next free one from 256 on."""
    table, free = {}, 256
    for byte in range(256):
        if chr(byte).isprintable() and chr(byte) not in " \xa0\xad":
            table[byte] = byte
        else:
            table[byte], free = free, free + 1
    return table


_BYTE_CHARACTERS = _byte_characters()


# Letters, digits and other visible characters of ASCII; 0 for all other bytes.
_KIND = np.array([0 if not 32 < c < 127 else 1 if chr(c).isalpha() else 2 if chr(c).isdigit()
                  else 3 for c in range(256)], np.uint8)


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces begin that encode independently of each other.

    One begins where white space follows another character, and between ASCII
    letters, digits and punctuation, but not after an apostrophe, which may
    begin a contraction: there every match of the split patterns ends.  Wider
    white space (no-break blanks and the like) joins its neighbours.
    """
    blank, kind = SEPARATORS[data], _KIND[data]
    cut = blank.copy()
    cut[1:] &= ~blank[:-1]
    cut[2:] &= data[:-2] != 0xC2
    cut[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    cut[1:] |= ((kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)
                & (data[:-1] != ord("'")))
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids, special tokens as text.

    ``keeps_space``: whether white space is part of the ids (byte-level
    vocabularies) or only separates words.
    """

    def __init__(self, definition: bytes, keeps_space: bool):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.tokenizer.encode_special_tokens = True
        self.keeps_space = keeps_space
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _word(self, word: str) -> bytes:
        characters = word.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(characters)]).tobytes()

    def _piece(self, piece: bytes) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            text = piece.decode()
            if not _LATIN.fullmatch(text):
                ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids)
                ids = ids.tobytes()
            else:
                split = (_BYTE_LEVEL_WORDS.findall(text) if self.keeps_space
                         else _WORD_END_WORDS.findall(text.lower()))
                ids = b"".join(map(self._word, split))
        self.recent[piece] = ids
        return ids

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of ``column`` in a row, and where each text's begin."""
        data, offsets = flat(column)
        if not len(data):
            return np.zeros(0, "<u4"), np.zeros(len(column) + 1, np.int64)
        starts = piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        if len(self.recent) > MAX_PIECES:
            self.older, self.recent = self.recent, {}
        _, first, which = np.unique(span_hashes(data, starts, ends),
                                    return_index=True, return_inverse=True)
        body, known = data.tobytes(), self.recent
        found = [known.get(piece) or self._piece(piece) for piece in
                 [body[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids = np.frombuffer(b"".join(found), "<u4")
        begins = np.cumsum(sizes) - sizes
        counts = sizes[which]
        total = np.concatenate([[0], np.cumsum(counts)])
        places = np.repeat(begins[which] - total[:-1], counts) + np.arange(total[-1])
        return ids[places], total[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=2)
def piece_encoder(definition: bytes, keeps_space: bool) -> PieceEncoder:
    """One encoder per Python process and vocabulary."""
    return PieceEncoder(definition, keeps_space)
