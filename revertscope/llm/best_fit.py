"""Packing whole documents into as few sequences as possible.

A sequence's fill depends only on lengths, and there are no more different lengths
than tokens in a sequence. So Spark counts the documents of each length, the counts
(a few thousand numbers, however many documents there are) are packed at once, and
Spark gives each document its place by its length and its number among those of equal length.

The counts are first reduced by dominance, after Martello and Toth: where a document
has companions that no other choice can beat, that sequence is fixed for good, as
often as the counts allow. What remains is packed best-fit, longest first.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revertscope.llm.frames import saved, slices, small_or_shuffled, utf8
from revertscope.llm.packing import WordIds

#: Sequences of the same make: ``((length, how many), ...)`` and the number of such sequences.
Group = tuple[tuple[tuple[int, int], ...], int]


class Lengths:
    """How many documents there are of each length; lengths that run out are gone."""

    def __init__(self, counts: Mapping[int, int]) -> None:
        self.counts = {int(length): int(n) for length, n in counts.items() if n}
        self.order = sorted(self.counts)

    def change(self, length: int, by: int) -> None:
        before = self.counts.get(length, 0)
        if before + by:
            self.counts[length] = before + by
            if not before:
                insort(self.order, length)
        elif before:
            del self.counts[length]
            del self.order[bisect_left(self.order, length)]

    def longest_up_to(self, room: int) -> int | None:
        place = bisect_right(self.order, room)
        return self.order[place - 1] if place else None

    def shortest(self, number: int, over: int = 0) -> list[int]:
        """The ``number`` shortest documents longer than ``over``, or as many as there are."""
        found: list[int] = []
        for length in self.order[bisect_right(self.order, over) :]:
            found += [length] * min(self.counts[length], number - len(found))
            if len(found) == number:
                break
        return found

    def longest_pair_up_to(self, room: int) -> int:
        """The greatest joint length of two documents that fit, or 0."""
        best, low, high = 0, 0, len(self.order) - 1
        while low <= high:
            a, b = self.order[low], self.order[high]
            if a + b > room or (low == high and self.counts[a] < 2):
                high -= 1
            else:
                best, low = max(best, a + b), low + 1
        return best


def best_companions(room: int, others: Lengths) -> tuple[int, ...] | None:
    """Documents that fill ``room`` at least as well as any others could, or None if no such set is certain.

    A set is certain if every other set that fits can be split so that each part is
    no longer than a document of its own in this set: an exchange then never costs a sequence.
    """
    longest = others.longest_up_to(room)
    if longest is None:
        return ()
    if longest == room:
        return (longest,)
    shortest = others.shortest(3)
    if sum(shortest[:2]) > room or len(shortest) == 1:
        return (longest,)
    if len(shortest) == 3 and sum(shortest) <= room:
        return None
    # At most two documents fit.
    if longest >= others.longest_pair_up_to(room):
        return (longest,)
    others.change(longest, -1)
    second = others.longest_up_to(room - longest)
    others.change(longest, 1)
    if second is None:
        return None
    over = others.shortest(2, over=second)
    return (longest, second) if len(over) < 2 or sum(over) > room else None


def fix_dominant(lengths: Lengths, capacity: int) -> list[Group]:
    """Take out all sequences that dominance settles, until it settles none."""
    fixed: list[Group] = []
    again = True
    while again:
        again = False
        for length in reversed(list(lengths.order)):
            while length in lengths.counts:
                lengths.change(length, -1)
                companions = best_companions(capacity - length, lengths)
                lengths.change(length, 1)
                if companions is None:
                    break
                made_of = Counter((length, *companions))
                # With fewer documents left, the same companions stay the best.
                times = min(lengths.counts[x] // n for x, n in made_of.items())
                for x, n in made_of.items():
                    lengths.change(x, -n * times)
                fixed.append((tuple(made_of.items()), times))
                again = True
    return fixed


def best_fit(lengths: Lengths, capacity: int) -> list[Group]:
    """Longest first, each document into the fullest sequence that has room for it."""
    by_gap: dict[int, list[Group]] = defaultdict(list)
    gaps: list[int] = []

    def put(gap: int, content: tuple[tuple[int, int], ...], times: int) -> None:
        if times:
            if not by_gap[gap]:
                insort(gaps, gap)
            by_gap[gap].append((content, times))

    for length in reversed(lengths.order):
        left = lengths.counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                content, times = by_gap[gap].pop()
                if not by_gap[gap]:
                    del gaps[at]
            else:
                gap, content, times = capacity, (), left
            # The next document of this length goes to the same sequence while it fits, as that is now the fullest.
            each = min(gap // length, left)
            used = min(times, left // each)
            put(gap - each * length, (*content, (length, each)), used)
            if content:
                put(gap, content, times - used)
            left -= each * used
    return [group for groups in by_gap.values() for group in groups]


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[Group]:
    """Sequences of at most ``capacity`` tokens for that many documents of each length."""
    lengths = Lengths(counts)
    return fix_dominant(lengths, capacity) + best_fit(lengths, capacity)


class Places:
    """Where the documents of each length go, by their number among those of equal length."""

    def __init__(self, groups: Iterable[Group]) -> None:
        taken: Counter[int] = Counter()
        rows, first = [], 0
        for content, times in groups:
            offset = 0
            for length, each in content:
                rows.append((self._key(length, taken[length]), each, first, offset))
                taken[length] += each * times
                offset += each * length
            first += times
        self.keys, self.each, self.first, self.offset = np.array(sorted(rows), np.int64).reshape(-1, 4).T

    @staticmethod
    def _key(length: int | np.ndarray, number: int | np.ndarray) -> int | np.ndarray:
        return (length << 44) + number

    def __call__(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence and the offset in it."""
        key = self._key(length, number)
        row = np.searchsorted(self.keys, key, side="right") - 1
        behind, each = key - self.keys[row], self.each[row]
        return self.first[row] + behind // each, self.offset[row] + behind % each * length


@lru_cache(maxsize=1)
def _word_ids(tokenizer: str) -> WordIds:
    """Tasks in one process share the words they have seen."""
    return WordIds(tokenizer)


def cut_documents(documents: DataFrame, tokenizer: str, capacity: int, end_id: int = 1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenised documents, ``end_id`` behind each, in pieces of ``capacity`` ids; the last piece may be shorter.

    ``doc_id, piece, start, length, ids``, and ``task, number``: which of the task's pieces of this length it is.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)
    kind = documents.schema[doc_id].dataType.simpleString()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = _word_ids(shared.value), TaskContext.get().partitionId()
        seen: Counter[int] = Counter()
        for part in slices(batches):
            rows = []
            for row, ids in enumerate(encode(utf8(part[1]), end_id)):
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    own = ids[start : start + capacity]
                    rows.append((row, piece, start, len(own), own.tobytes(), seen[len(own)]))
                    seen[len(own)] += 1
            row, piece, start, length, ids, number = zip(*rows, strict=True)
            longs = [pa.array(x, pa.int64()) for x in (start, length)]
            yield pa.RecordBatch.from_arrays(
                [part[0].take(pa.array(row)), pa.array(piece, pa.int32()), *longs, pa.array(ids, pa.binary()),
                 pa.array([task] * len(rows), pa.int32()), pa.array(number, pa.int64())],
                [doc_id, "piece", "start", "length", "ids", "task", "number"],
            )
        encode.words.clear()

    schema = f"`{doc_id}` {kind}, piece int, start long, length long, ids binary, task int, number long"
    return documents.select(F.col(doc_id), F.col(text).cast("string")).mapInArrow(cut, schema)


def pack_whole_documents(
    documents: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids, sequence_id, offset``.

    Only documents longer than ``capacity`` are cut. Sequences are numbered from 0,
    and their pieces follow each other without gaps. ``ids`` are little-endian
    unsigned 32-bit numbers. A null or empty text is just ``end_id``; repeated rows
    are packed each; other columns are not read; an empty table gives no rows.
    ``tokenizer`` is the JSON text of a tokenizer as :class:`WordIds` asks for.
    """
    pieces = saved(cut_documents(documents, tokenizer, capacity, end_id, doc_id, text), "zstd")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n")).checkpoint()
    counts = {row["length"]: row["n"] for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = documents.sparkSession.sparkContext.broadcast(Places(plan_sequences(counts, capacity)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = places.value(length.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = pieces.join(small_or_shuffled(before), ["length", "task"]).withColumn("place", place("length", F.col("number") + F.col("before")))
    return placed.select(doc_id, "piece", "start", "length", "ids", "place.sequence_id", "place.offset")
