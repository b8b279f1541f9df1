"""Groups of near copies: an exact Jaccard join of word shingles by parity sketches.

Every shingle's hash names one bit of a very wide sketch, and flips it. Two
sketches then differ in at most as many bits as the sets differ in shingles.
Similar sets of sizes ``a`` and ``b`` differ in at most
``(a + b) * (100 - p) / (100 + p)`` shingles at ``p`` percent. So if the sketch is cut
into more blocks than that, some block is the same in both. What a block holds is
kept as the XOR of its shingles' hashes, and sets that share a block are compared.

The number of blocks goes with the size, so sets meet in bands of sizes; a set
takes part in its own band and in the next. Blocks without shingles say nothing.
There are spare blocks for them, and a set with more empty blocks than spare ones
is cut anew with other hashes as well, so no pair is missed.

Sets that share a block are not all paired. Each is first compared with the
least of them. Only where that leaves several groups in a block are sets of
different groups compared. Texts are read only for pairs that a narrow sketch,
and then one as wide as the set is large, cannot rule out.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest
from zstandard import ZstdCompressor, ZstdDecompressor

from revertscope.llm.frames import saved, slices, small_or_shuffled, utf8

#: Bits of the narrow sketch that goes with each set.
SKETCH_BITS = 512
#: Sets that a task remembers to have dealt with; copies of them are passed over.
SETS_IN_MEMORY = 500_000

MIX = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Distinct 64-bit hashes of all runs of ``words`` words, ascending; A-Z count as a-z.

    A text with fewer words has one shingle, one without words has none.
    """
    found = text.lower().split()
    if len(found) < words:
        return np.array([xxh3_64_intdigest(b" ".join(found), seed=1)] if found else [], np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    runs = hashes[: len(hashes) - words + 1].copy()
    for k in range(1, words):
        runs = runs * MIX + hashes[k : len(hashes) - words + 1 + k]
    return np.unique(_mix(runs))


def set_id(shingles: np.ndarray) -> int:
    """The same number for the same set."""
    return xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


@lru_cache
def _bands(percent: int) -> tuple[int, ...]:
    """The least sizes of bands such that similar sets lie in one band or in neighbours."""
    least = [1]
    while least[-1] < 1 << 40:
        least.append(max(least[-1] + 1, (least[-1] - 1) * 100 // percent + 1))
    return tuple(least)


def block_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Numbers of which two sets share one at least if they are ``percent`` similar.

    They have 48 bits, which keeps the shuffle small. Sets that share one by
    chance are told apart by their sketches.
    """
    bands, keys = _bands(percent), []
    own = bisect_right(bands, len(shingles)) - 1
    for band in (own, own + 1):
        most = 2 * (bands[band + 1] - 1) * (100 - percent) // (100 + percent)
        blocks = most + 1 + most // 8
        hashes, level = shingles, 0
        while True:
            block = ((hashes >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
            starts = np.flatnonzero(np.diff(block, prepend=np.uint64(blocks)))
            place = block[starts] + np.uint64(band << 48) + np.uint64(level << 40)
            keys.append(_mix(np.bitwise_xor.reduceat(hashes, starts) + _mix(place * MIX)) >> np.uint64(16))
            if blocks - len(starts) < blocks - most:
                break
            level += 1
            hashes = np.sort(_mix(shingles + np.multiply(MIX, np.array([level], np.uint64))))
    return np.concatenate(keys)


def _wide_sketch(shingles: np.ndarray) -> np.ndarray:
    """The set's parity sketch in bytes, of at least as many bits as it has shingles."""
    bits = max(SKETCH_BITS, 1 << len(shingles).bit_length())
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8))


def _folded(sketch: np.ndarray, size: int) -> np.ndarray:
    """The sketch that the same set has in ``size`` bytes."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, size))


def _profiles(documents: DataFrame, doc_id: str, text: str, words: int) -> DataFrame:
    """Per document: its id as ``doc``, the number of shingles, the set's id and its two sketches."""

    def profile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = [shingle_set(x, words) for x in utf8(part[1])]
            wide = [_wide_sketch(s) for s in sets]
            yield pa.RecordBatch.from_arrays([
                part[0], pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([_folded(s, SKETCH_BITS // 8).view(np.int64) for s in wide], pa.list_(pa.int64())),
                pa.array([s.tobytes() for s in wide], pa.binary()),
            ], ["doc", "n", "set", "sketch", "wide"])

    kind = documents.schema[doc_id].dataType.simpleString()
    return documents.select(doc_id, F.col(text).cast("string")).mapInArrow(profile, f"doc {kind}, n long, set long, sketch array<long>, wide binary")


def _keys(documents: DataFrame, text: str, words: int, percent: int) -> DataFrame:
    """``key`` and ``set`` for every block of every set."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for part in slices(batches):
            ids, keys = [], []
            for x in utf8(part[0]):
                shingles = shingle_set(x, words)
                own = set_id(shingles)
                if len(shingles) and own not in seen:
                    seen.add(own)
                    keys.append(block_keys(shingles, percent))
                    ids.append(np.full(len(keys[-1]), own))
            if len(seen) > SETS_IN_MEMORY:
                seen.clear()
            if keys:
                yield pa.RecordBatch.from_pydict({"key": np.concatenate(keys).view(np.int64), "set": np.concatenate(ids)})

    return documents.select(F.col(text).cast("string")).mapInArrow(cut, "key long, set long")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and narrow sketches leave two sets a chance to be similar."""
    na, nb = F.col(f"{a}.n"), F.col(f"{b}.n")
    bits = sum(
        (F.bit_count(F.get(F.col(f"{a}.sketch"), F.lit(i)).bitwiseXOR(F.get(F.col(f"{b}.sketch"), F.lit(i)))) for i in range(SKETCH_BITS // 64)),
        F.lit(0),
    )
    return (100 * F.least(na, nb) >= percent * F.greatest(na, nb)) & (bits * (100 + percent) <= (na + nb) * (100 - percent))


def _left_by_wide_sketches(pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose wide sketches differ in few enough bits; ``both`` is the sum of their sizes."""

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            keep = []
            for both, *wide in zip(*(part[c].to_pylist() for c in ("both", "wide_a", "wide_b")), strict=True):
                size = min(map(len, wide))
                a, b = (_folded(np.frombuffer(x, np.uint8), size) for x in wide)
                keep.append(int.from_bytes((a ^ b).tobytes()).bit_count() * (100 + percent) <= both * (100 - percent))
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.select("a", "b", "both", "wide_a", "wide_b").mapInArrow(check, "a long, b long")


def _texts_of_sets(texts: DataFrame, words: int) -> DataFrame:
    """The compressed ``text`` of each ``set``; texts that have another set, under a repeated id, are left out."""

    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small = ZstdCompressor()
        for part in slices(batches):
            rows = [(s, small.compress(x)) for s, x in zip(part[0].to_pylist(), utf8(part[1]), strict=True) if set_id(shingle_set(x, words)) == s]
            yield pa.RecordBatch.from_arrays([pa.array([s for s, _ in rows], pa.int64()), pa.array([x for _, x in rows], pa.binary())], ["set", "text"])

    return texts.select("set", F.col("text").cast("string")).mapInArrow(compress, "set long, text binary").dropDuplicates(["set"])


def _verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` of sets whose similarity is ``percent`` or more; ``texts`` has one compressed text per set."""

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = ZstdDecompressor()
        for part in slices(batches):
            left, right = ([shingle_set(whole.decompress(x), words) for x in part[c].to_pylist()] for c in ("text_a", "text_b"))
            both = np.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(left, right, strict=True)], np.int64)
            either = np.array([len(a) + len(b) for a, b in zip(left, right, strict=True)], np.int64) - both
            yield part.select(["a", "b"]).filter(pa.array(100 * both >= percent * either))

    with_a = pairs.join(texts.select(F.col("set").alias("a"), F.col("text").alias("text_a")), "a")
    with_b = with_a.join(texts.select(F.col("set").alias("b"), F.col("text").alias("text_b")), "b")
    return with_b.select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``node`` and the least node reachable from it as ``label``, for all nodes in links ``a, b``.

    Labels spread along links, then each takes its label's label, which halves the way that is left.
    """
    edges = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")).withColumn("label", F.least("node", "label")).checkpoint()
    while True:
        near = edges.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        spread = labels.join(near, F.col("node") == F.col("a")).select("node", F.col("label").alias("old"), F.least("label", "near").alias("via"))
        after = (
            spread.join(labels.select(F.col("node").alias("via"), F.col("label").alias("next")), "via")
            .select("node", F.least("via", "next").alias("label"), (F.least("via", "next") != F.col("old")).alias("moved")).checkpoint()
        )
        labels = after.select("node", "label")
        if after.where("moved").isEmpty():
            return labels


def near_copy_groups(
    documents: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row.

    Texts link when their shingle sets' intersection is at least ``percent`` of
    their union. ``component_id`` is the least ``doc_id`` reachable by links.
    Null texts and texts without words link with nothing.
    """
    profiles = _profiles(documents, doc_id, text, words).checkpoint()
    sets = profiles.where(F.col("set").isNotNull()).groupBy("set").agg(F.min("doc").alias("doc"), *(F.first(c).alias(c) for c in ("n", "sketch", "wide")))

    block = Window.partitionBy("key")
    shared = (
        _keys(documents, text, words, percent)
        .withColumns({"hub": F.min("set").over(block), "most": F.max("set").over(block), "several": F.count("*").over(block) > 2})
        .where(F.col("hub") < F.col("most")).drop("most")
    )
    shared = saved(shared)
    known = sets.join(small_or_shuffled(shared.select("set").distinct()), "set", "left_semi").checkpoint()

    def linked(pairs: DataFrame) -> DataFrame:
        a, b = known.alias("a"), known.alias("b")
        likely = (
            pairs.distinct().alias("p").join(a, F.col("p.a") == F.col("a.set")).join(b, F.col("p.b") == F.col("b.set"))
            .where(_may_link("a", "b", percent))
            .select("p.a", "p.b", (F.col("a.n") + F.col("b.n")).alias("both"), F.col("a.wide").alias("wide_a"), F.col("b.wide").alias("wide_b"))
        )
        left = _left_by_wide_sketches(likely, percent).checkpoint()
        sides = left.select(F.explode(F.array("a", "b")).alias("set")).distinct()
        wanted = known.select("set", F.col("doc").alias(doc_id)).join(sides, "set", "left_semi").checkpoint()
        texts = _texts_of_sets(documents.select(doc_id, F.col(text).alias("text")).join(small_or_shuffled(wanted), doc_id), words)
        return _verified(left, texts, words, percent).checkpoint()

    links = linked(shared.where(F.col("set") != F.col("hub")).select(F.col("hub").alias("a"), F.col("set").alias("b")))
    groups = components(links)

    # Where only two sets share a block, the comparison above was all there is.
    crowded = shared.where("several").drop("several")

    def apart() -> DataFrame:
        """The sets in blocks that still hold several groups, with the group of each as ``label``."""
        grouped = crowded.join(groups, F.col("set") == F.col("node"), "left").select("key", "set", "hub", F.coalesce("label", "set").alias("label"))
        bounds = {"low": F.min("label").over(block), "high": F.max("label").over(block)}
        return grouped.withColumns(bounds).where(F.col("low") < F.col("high")).drop("low", "high").checkpoint()

    # An arbitrary hub may be too far from other copies of the same text. The set that shares most with
    # others is near the middle of them, so crowded blocks are compared with that one as well.
    left = apart()
    met = left.withColumn("met", F.count("*").over(block))
    shares = F.sum("met").over(Window.partitionBy("set"))
    central = met.withColumn("shares", shares).withColumn("middle", F.max(F.struct("shares", "set", "label")).over(block))
    others = central.where(F.col("label") != F.col("middle.label"))
    more = linked(others.select(F.least("middle.set", "set").alias("a"), F.greatest("middle.set", "set").alias("b")))
    if not more.isEmpty():
        links = links.union(more).checkpoint()
        groups = components(links)
        left = apart()

    # Sets of groups that no hub joined are compared with each other.
    with_sketch = left.join(known, "set").select("key", "set", "hub", "label", "n", "sketch").checkpoint()
    a, b = with_sketch.alias("a"), with_sketch.alias("b")
    rest = a.join(
        b, (F.col("a.key") == F.col("b.key")) & (F.col("a.label") < F.col("b.label"))
        & (F.col("a.set") != F.col("a.hub")) & (F.col("b.set") != F.col("b.hub")) & _may_link("a", "b", percent),
    ).select(F.col("a.set").alias("a"), F.col("b.set").alias("b"))
    more = linked(rest)
    if not more.isEmpty():
        groups = components(links.union(more))

    labelled = profiles.join(groups, F.col("set") == F.col("node"), "left").select("doc", "n", F.coalesce("label", "set").alias("label"))
    # A document alone in its group is its own first one, so only real groups are looked up.
    first = (
        labelled.where(F.col("label").isNotNull()).groupBy("label").agg(F.min("doc").alias("first"), F.count("*").alias("members"))
        .where("members > 1").select("label", "first").checkpoint()
    )
    return labelled.join(small_or_shuffled(first), "label", "left").select(
        F.col("doc").alias(doc_id), F.col("n").alias("n_shingles"), F.coalesce("first", "doc").alias("component_id")
    )
