"""Byte-level BPE encoding and decoding as a reduction over a tree of text pieces.

Encodings do not simply concatenate: tokens next to a cut may differ from those
of the whole text. So a long text is halved down to short leaves, the leaves are
encoded, and neighbours are joined by encoding a window around their seam anew.
The window grows until it begins and ends where a word starts after a blank.
The split pattern never reaches across such a place, so no token outside the
window can change, and joining is exact and associative. Decoding is plain
concatenation up the same tree.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from revertscope.llm.frames import slices

#: How texts are split before merging: contractions, words, numbers, symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts of at most this many characters are leaves of the tree.
LEAF_CHARS = 4096


def read_ranks(path: str) -> dict[bytes, int]:
    """The merge ranks in a file of lines ``base64 rank``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@dataclass(frozen=True)
class Encoded:
    """A stretch of text and its token ids."""

    text: str
    ids: list[int]


def _seams(text: str) -> tuple[int, int]:
    """The first and the last place in a text where a blank follows something else, or its ends.

    No match of the split pattern holds a blank after another character unless
    that is white space too, so such a place always lies between two matches.
    """
    first = text.find(" ", 1)
    while first > 0 and text[first - 1].isspace():
        first = text.find(" ", first + 1)
    last = text.rfind(" ", 1)
    while last > 0 and text[last - 1].isspace():
        last = text.rfind(" ", 1, last)
    return (first if first > 0 else len(text)), max(last, 0)


class ByteBPE:
    """Encodes and decodes texts by given ranks; ``encode_leaf`` handles short texts at once."""

    def __init__(self, ranks: dict[bytes, int], leaf_chars: int = LEAF_CHARS) -> None:
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.encode_leaf: Callable[[str], list[int]] = encoding.encode_ordinary
        self.token_bytes = dict(zip(ranks.values(), ranks, strict=True))
        self.leaf_chars = leaf_chars

    def encode(self, text: str) -> list[int]:
        return self._encode(text).ids

    def _encode(self, text: str) -> Encoded:
        if len(text) <= self.leaf_chars:
            return Encoded(text, self.encode_leaf(text))
        middle = len(text) // 2
        return self.join(self._encode(text[:middle]), self._encode(text[middle:]))

    def join(self, left: Encoded, right: Encoded) -> Encoded:
        """The encoding of both texts in a row."""
        start, stop = _seams(left.text)[1], _seams(right.text)[0]
        window = self.encode_leaf(left.text[start:] + right.text[:stop])
        keep = len(left.ids) - self._covering(reversed(left.ids), left.text[start:])
        skip = self._covering(right.ids, right.text[:stop])
        return Encoded(left.text + right.text, left.ids[:keep] + window + right.ids[skip:])

    def _covering(self, ids: Iterable[int], text: str) -> int:
        """How many of the first ids make up as many bytes as the text has."""
        left, n = len(text.encode()), 0
        for n, token in enumerate(ids, 1):
            left -= len(self.token_bytes[token])
            if left <= 0:
                break
        return n if text else 0

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self.leaf_chars:
            return b"".join(map(self.token_bytes.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def _apply(documents: DataFrame, ranks: dict[bytes, int], key: str, value: str, schema: str, row: Callable) -> DataFrame:
    """``row(codec, value)`` gives the columns after the key for each row."""
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    names = [x.split()[0] for x in schema.split(", ")]
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32())}
    kinds = [types[x.split()[1]] for x in schema.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ByteBPE(shared.value)
        for part in slices(batches):
            columns = zip(*(row(codec, x) for x in part[1].to_pylist()), strict=True)
            yield pa.RecordBatch.from_arrays([part[0], *map(pa.array, columns, kinds)], [key, *names])

    return documents.select(key, value).mapInArrow(run, f"`{key}` {documents.schema[key].dataType.simpleString()}, {schema}")


def encode_texts(documents: DataFrame, ranks: dict[bytes, int], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the token ``ids`` of every row; null texts give no ids."""
    return _apply(documents, ranks, doc_id, text, "ids array<int>", lambda codec, x: (codec.encode(x or ""),))


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int], doc_id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``doc_id`` and the UTF-8 ``content`` of every row; null ids give no bytes."""
    return _apply(encoded, ranks, doc_id, ids, "content binary", lambda codec, x: (codec.decode(x or []),))


def round_trip_digests(documents: DataFrame, ranks: dict[bytes, int], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode in one pass: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    The digests are of the decimal ids joined by blanks and of the decoded bytes.
    """

    def row(codec: ByteBPE, content: str | None) -> tuple[int, str, str]:
        ids = codec.encode(content or "")
        return len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(), sha256(codec.decode(ids)).hexdigest()

    return _apply(documents, ranks, doc_id, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", row)
