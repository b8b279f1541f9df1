"""Packing tokenised documents into training sequences of several lengths.

Documents are routed by length to tiers of context sizes, powers of two. Whole
windows of the longest size are cut off first; what is left of a document opens
a window of the smallest size that holds it, longest first. The gap behind it is
filled with pieces from shorter tiers: the longest that fits, again and again,
and at last a part of one. So windows are full, and a document in a short window
is not spread over a long one. Windows of one size are gathered into step groups
of equal numbers of tokens.

Each task packs its own documents and leaves at most one window unfilled.
"""

from __future__ import annotations

import struct
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revertscope.llm.frames import slices, utf8

#: Words that a task remembers the ids of, and those that the process keeps for later tasks.
WORDS_IN_MEMORY = 300_000
CORES_IN_MEMORY = 350_000
#: Tokens waiting to be packed together; more give fewer cuts, and take more memory.
TOKENS_IN_POOL = 1_000_000

#: How byte-level vocabularies spell bytes: printable ones as they are, the others from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
SPELLING = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - PRINTABLE))}

PUNCTUATION = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def _packed(ids: Sequence[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit numbers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def _is_plain(word: bytes) -> bool:
    """Whether all are composed lower-case letters of the Latin alphabets."""
    if word.isascii():
        return word.isalpha() and word.islower()
    text = word.decode()
    return text.isalpha() and max(text) < "\u0250" and text == text.lower() and is_normalized("NFC", text)


class _CoreIds(dict[bytes, bytes]):
    """Packed ids of words without the punctuation behind them, tokenised when first asked for."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        if _is_plain(word):
            spelled = word.decode() if word.isascii() else word.decode("latin-1").translate(SPELLING)
            ids = [token.id for token in self.model.tokenize(spelled)]
        else:
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        self[word] = packed = _packed(ids)
        return packed


class _SplitIds(dict[bytes, bytes]):
    """Packed ids of words as they stand between white space, put together when first asked for."""

    def __init__(self, cores: _CoreIds) -> None:
        super().__init__()
        self.cores = cores

    def __missing__(self, word: bytes) -> bytes:
        core = word if word.isalpha() or b"<|" in word else word.rstrip(PUNCTUATION)
        if core and core != word and core.decode()[-1].isalnum():
            packed = self.cores[core] + self.cores[word[len(core) :]]
        else:
            packed = self.cores[word]
        self[word] = packed
        return packed


class WordIds:
    """Ids of texts under a byte-level tokenizer that never joins across white space and ignores it and case.

    Texts repeat their words, so each word is tokenised once. Punctuation behind
    a letter or digit is split from it by the tokenizer, and so is looked up
    apart; special tokens stay whole. Words of lower-case Latin letters go straight
    to the tokenizer's model, as its earlier steps leave them whole.
    """

    def __init__(self, tokenizer: str) -> None:
        self.cores = _CoreIds(Tokenizer.from_str(tokenizer))
        self.words = _SplitIds(self.cores)

    def __call__(self, texts: Sequence[bytes], end_id: int) -> list[np.ndarray]:
        """The ids of each text, then ``end_id``."""
        end, found = _packed([end_id]), []
        for text in texts:
            if len(self.words) > WORDS_IN_MEMORY:
                self.words.clear()
            if len(self.cores) > CORES_IN_MEMORY:
                self.cores.clear()
            # Special tokens are found by their exact spelling; other text may as well be in lower case.
            split = (text if b"<|" in text else text.lower()).split()
            found.append(np.frombuffer(b"".join([*map(self.words.__getitem__, split), end]), "<u4"))
        return found


@lru_cache(maxsize=1)
def _word_ids(tokenizer: str) -> WordIds:
    """Tasks in one process share the words they have seen."""
    return WordIds(tokenizer)


@dataclass(order=True)
class Piece:
    """``length`` ids of document ``row`` from ``start`` on."""

    length: int
    row: int
    start: int
    ids: np.ndarray = field(compare=False, repr=False)

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return (
            Piece(length, self.row, self.start, self.ids[:length]),
            Piece(self.length - length, self.row, self.start + length, self.ids[length:]),
        )


def fill_windows(pieces: Iterable[Piece], tiers: Sequence[int], last: bool) -> tuple[list[tuple[int, list[Piece]]], list[Piece]]:
    """Pack pieces into full windows ``(size, pieces)``; also returns the pieces that are left.

    With ``last`` none are left, and the last window may have a gap at its end.
    ``tiers`` are the window sizes, ascending.
    """
    longest, pool, windows = tiers[-1], [], []
    for piece in pieces:
        while piece.length >= longest:
            head, piece = piece.cut(longest)
            windows.append((longest, [head]))
        if piece.length:
            pool.append(piece)
    pool.sort()
    waiting = sum(p.length for p in pool)
    while pool and (last or waiting >= longest):
        piece = pool.pop()
        size = next(t for t in tiers if t >= piece.length) if waiting >= longest else longest
        window, gap = [piece], size - piece.length
        while gap and pool:
            fits = bisect_right(pool, gap, key=lambda p: p.length)
            if fits:
                piece = pool.pop(fits - 1)
            else:
                piece, rest = pool.pop(0).cut(gap)
                insort(pool, rest)
            window.append(piece)
            gap -= piece.length
        waiting -= size - gap
        windows.append((size, window))
    return windows, pool


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    end_id: int = 1,
    tiers: Sequence[int] = (256, 512, 1024, 2048),
    step_tokens: int = 32_768,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per piece: where its ids come from and where they lie.

    ``doc_id, start, length, doc_tokens``: the piece starts after ``start`` of
    the document's ids, the end mark included. ``sequence_id, offset,
    context_size``: its place in a sequence. ``step_id``: sequences of one step
    hold ``step_tokens`` ids in all; only a task's last steps mix sizes or hold
    fewer. ``ids``: little-endian unsigned 32-bit numbers. A null or empty text
    is just the end mark. ``tokenizer`` is the JSON text of a tokenizer as
    :class:`WordIds` asks for.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)
    kind = documents.schema[doc_id].dataType.simpleString()
    names = [doc_id, "start", "length", "doc_tokens", "sequence_id", "offset", "context_size", "step_id", "ids"]

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _word_ids(shared.value)
        base = TaskContext.get().partitionId() << 40
        keys: dict[int, tuple[object, int]] = {}
        open_steps: dict[int, tuple[int, int]] = defaultdict(lambda: (0, 0))
        rows = sequences = steps = waiting = 0
        pool: list[Piece] = []

        def step_of(size: int) -> int:
            """The open step for a window of this size, or a new one."""
            nonlocal steps
            step, room = open_steps[size]
            if room < size:
                steps += 1
                step, room = steps, max(step_tokens, size)
            open_steps[size] = step, room - size
            return base + step

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal pool, sequences
            windows, pool = fill_windows(pool, tiers, last)
            for start in range(0, len(windows), 512):
                out: list[tuple] = []
                for size, window in windows[start : start + 512]:
                    sequences, offset, step = sequences + 1, 0, step_of(size)
                    for p in window:
                        out.append((*keys[p.row], p.start, p.length, base + sequences, offset, size, step, p.ids.tobytes()))
                        offset += p.length
                key, total, begin, *rest = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array(key, key_type), pa.array(begin, pa.int64()), pa.array(rest[0], pa.int64()), pa.array(total, pa.int64()),
                    *(pa.array(x, pa.int64()) for x in rest[1:5]), pa.array(rest[5], pa.binary()),
                ], names)
            left = {p.row for p in pool}
            for row in [r for r in keys if r not in left]:
                del keys[row]

        key_type = None
        for part in slices(batches):
            key_type = part[0].type
            for key, ids in zip(part[0].to_pylist(), encode(utf8(part[1]), end_id), strict=True):
                keys[rows] = key, len(ids)
                pool.append(Piece(len(ids), rows, 0, ids))
                rows, waiting = rows + 1, waiting + len(ids)
            if waiting >= TOKENS_IN_POOL:
                yield from packed(last=False)
                waiting = 0
        if pool:
            yield from packed(last=True)
        encode.words.clear()

    schema = f"`{doc_id}` {kind}, " + ", ".join(f"{c} long" for c in names[1:-1]) + ", ids binary"
    return documents.select(F.col(doc_id), F.col(text).cast("string")).mapInArrow(pack, schema)
