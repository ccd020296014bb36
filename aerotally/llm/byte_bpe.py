"""Byte-level BPE encoding and decoding with ``tiktoken`` and a local rank file.

The rank file is read once on the driver and sent to the executors, which
build the encoding once per Python process.  Texts of any length are encoded
whole: long ones are cut where the split pattern always ends a match, so the
ids equal those of the uncut text.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aerotally.llm.batches import id_text, map_slices, shared_file

# Split pattern of the rank files.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

# Texts are cut after this many characters, at the next safe boundary.
LONG_TEXT = 1 << 18

# No match of the pattern runs from a word character into white space, and
# none looks back, so the text may be cut between them.
_SAFE_CUT = re.compile(r"(?<=\w)(?=[ \n])")

# Longer runs of white space exhaust the split pattern.  All of a run is one match,
# but for a last blank that goes with the visible character after it.
LONG_BLANK = 1 << 18
_LONG_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
                          rf"{{{LONG_BLANK},}}")


@lru_cache(maxsize=4)
def encoding(ranks: bytes, pattern: str = SPLIT_PATTERN):
    """The encoding for the bytes of a rank file."""
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=pattern, special_tokens={},
                             mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs})


def _cut(text: str, size: int) -> list[str]:
    out, start = [], 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        out.append(text[start:cut.start()])
        start = cut.start()
    return [*out, text[start:]]


def pieces(text: str, size: int = LONG_TEXT) -> list[str]:
    """``text`` in pieces of about ``size`` characters that encode independently.

    A long run of white space is a piece of its own.
    """
    out, start = [], 0
    for run in _LONG_BLANKS.finditer(text) if len(text) > LONG_BLANK else ():
        end = run.end() - (run.end() < len(text))
        out += [*_cut(text[start:run.start()], size), text[run.start():end]]
        start = end
    return [*out, *_cut(text[start:], size)]


def _ids(text: str, ranks: bytes, pattern: str) -> bytes:
    found = []
    for piece in pieces(text):
        blank = len(piece) >= LONG_BLANK - 1 and piece.isspace()
        encoder = encoding(ranks, r"\s+" if blank else pattern)
        found.append(np.array(encoder.encode_ordinary(piece), dtype="<u4").tobytes())
    return b"".join(found)


def encode(docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """One row per document: ``doc_id`` and ``ids``, little-endian unsigned 32-bit.

    A null or empty text has no ids.  Repeated rows and null ids are encoded
    like any other row; no special tokens are recognised.
    """
    ranks = shared_file(docs.sparkSession, rank_file)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = [_ids(text, ranks.value, pattern) for text in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return map_slices(id_text(docs), run, "doc_id long, ids binary")


def decode(encoded: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Adds ``bytes``, the raw bytes that the ``ids`` of each row stand for.

    Bytes, not text: ids cut anywhere decode to exactly their own bytes, even
    inside a character.
    """
    ranks = shared_file(encoded.sparkSession, rank_file)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        decoder = encoding(ranks.value, pattern)
        texts = [decoder.decode_bytes(np.frombuffer(ids, dtype="<u4").tolist())
                 for ids in batch.column("ids").to_pylist()]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.binary())],
            ["doc_id", "ids", "bytes"])

    return map_slices(encoded.select("doc_id", "ids"), run,
                      "doc_id long, ids binary, bytes binary", "ids")
