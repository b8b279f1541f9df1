"""Phrases whose words stand together more often than apart, mined one length after the other.

The occurrences of each length are kept as a relation sorted by place, stored as
arrays: the entry at a place says which phrase starts there. A mark between
pieces keeps phrases from reaching across. Each round

1. counts the groups of equal phrases over all chunks of text,
2. tells each chunk which of its groups are frequent, from where they were counted, and
3. merges the relation with itself at the next place: two frequent phrases that
   overlap in all but their outer words are an occurrence one word longer.

A phrase is named by the numbers of its two overlapping parts, so counts are
exact and no phrase is told by a hash. Chunks hold a bounded number of words, and
are all that a task ever loads at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revertscope.llm.frames import discard, saved, slices, small_or_shuffled, utf8

#: Characters that end a piece; no phrase reaches across them.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_ENDS_TO_DOTS = bytes.maketrans(PIECE_ENDS, b"." * len(PIECE_ENDS))

#: Words gathered in one chunk; only a single longer text makes a larger one.
WORDS_PER_CHUNK = 1_000_000

#: Chunks in one file of the relation, and so the most that a task holds when it writes or reads them.
CHUNKS_PER_FILE = 4

#: Words for each part that pairs of phrases are dealt to. Counts are summed for one part at a time, which has fewer pairs than words.
WORDS_PER_PART = 500_000

#: Frequent phrases are broadcast up to this number and joined by a shuffle beyond it.
BROADCAST_PHRASES = 500_000

_WORD_GROUPS = pa.list_(pa.struct([("word", pa.string()), ("n", pa.int64())]))
_PAIR_GROUPS = pa.list_(pa.struct([("part", pa.int64()), ("first", pa.int64()), ("size", pa.int64()), ("block", pa.binary())]))


def _groups(kind: pa.ListType, *columns: pa.Array) -> pa.Array:
    """One list that holds all rows of the columns."""
    rows = pa.StructArray.from_arrays(columns, fields=list(kind.value_type))
    return pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)


def _packed(codes: np.ndarray) -> pa.Array:
    """One binary value: 32-bit codes, compressed, as they are shuffled in every round."""
    return pa.array([pa.compress(codes.astype(np.int32).tobytes(), "zstd", asbytes=True)])


def _unpacked(codes: pa.Scalar, places: pa.Scalar) -> np.ndarray:
    return np.frombuffer(pa.decompress(codes.as_buffer(), 4 * places.as_py(), "zstd"), np.int32)


_BLOCK = "size long, block binary"


def _blocks(keys: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    """Columns of 64-bit numbers, one compressed block for each key.

    The first column holds its steps, and numbers are taken apart into bytes, as most high bytes are equal.
    """
    order = np.argsort(keys, kind="stable")
    found, starts = np.unique(keys[order], return_index=True)
    blocks, sizes = [], np.diff(starts, append=len(keys))
    for start, size in zip(starts, sizes, strict=True):
        part = rows[:, order[start : start + size]]
        part[0] = np.diff(part[0], prepend=0)
        blocks.append(pa.compress(part[..., None].view(np.uint8).transpose(0, 2, 1).tobytes(), "zstd", asbytes=True))
    return pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(sizes, pa.int64()), pa.array(blocks, pa.binary())], ["key", "size", "block"])


def _opened(sizes: pa.Array, blocks: pa.Array, columns: int) -> np.ndarray:
    """All rows of some blocks."""
    parts = []
    for size, block in zip(sizes.to_pylist(), blocks, strict=True):
        planes = np.frombuffer(pa.decompress(block.as_buffer(), 8 * columns * size, "zstd"), np.uint8).reshape(columns, 8, size)
        part = np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int64)[..., 0]
        part[0] = np.cumsum(part[0])
        parts.append(part)
    return np.concatenate(parts, axis=1)


def _word_relation(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of words from rows ``lang, text``: at each place the word's index in ``groups``, -1 between pieces."""
    base, chunks, waiting = TaskContext.get().partitionId() << 32, 0, 0
    # The mark between pieces is word 0 of every index, as no word holds a dot.
    new_index = lambda: defaultdict(None, {b".": 0})
    indexes: dict[str, defaultdict] = defaultdict(new_index)
    places: dict[str, list[np.ndarray]] = defaultdict(list)

    def emptied() -> Iterator[pa.RecordBatch]:
        nonlocal chunks
        for lang, index in indexes.items():
            codes = np.concatenate(places[lang]) - 1
            counts = np.bincount(codes[codes >= 0], minlength=len(index) - 1)
            words = pa.array(list(index)[1:], pa.binary()).cast(pa.string())
            chunks += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([base + chunks]), pa.array([lang]), pa.array([len(codes)]), _packed(codes), _groups(_WORD_GROUPS, words, pa.array(counts, pa.int64()))],
                ["chunk", "lang", "places", "codes", "groups"],
            )
        indexes.clear()
        places.clear()

    for part in slices(batches):
        for lang, text in zip(part[0].to_pylist(), utf8(part[1]), strict=True):
            # On bytes, lower() changes A-Z only, and split() knows ASCII blanks only.
            found = text.lower().translate(_ENDS_TO_DOTS).replace(b".", b" . ").split()
            found.append(b".")
            index = indexes[lang]
            index.default_factory = index.__len__
            places[lang].append(np.fromiter(map(index.__getitem__, found), np.int32, len(found)))
            waiting += len(found)
            if waiting >= WORDS_PER_CHUNK:
                yield from emptied()
                waiting = 0
    yield from emptied()


def _dealt_pairs(head: np.ndarray, tail: np.ndarray, n: np.ndarray, parts: int) -> tuple[np.ndarray, pa.Array]:
    """A chunk's pairs in one block for each part that their hash deals them to, and the place of each pair in all blocks.

    Most pairs are rare, and a chunk has nearly as many as words. In a block each takes a few bytes.
    """
    mixed = head.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ tail.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    part = (mixed >> np.uint64(32)) % np.uint64(parts)
    places = np.empty(len(part), np.int32)
    places[np.argsort(part, kind="stable")] = np.arange(len(part))
    key, size, block = _blocks(part, np.stack([head, tail, n])).columns
    first = np.cumsum(size.to_numpy()) - size.to_numpy()
    return places, _groups(_PAIR_GROUPS, key, pa.array(first, pa.int64()), size, block)


def _merged_relation(batches: Iterable[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Occurrences one word longer, from rows ``chunk, places, codes, frequent``: blocks of the frequent groups' indexes and numbers."""
    for batch in batches:
        for row in range(batch.num_rows):
            frequent = batch["frequent"][row].values
            known, numbers = _opened(frequent.field("size"), frequent.field("block"), 2)
            # In the order of their numbers, so that the pairs below come out sorted.
            order = np.argsort(numbers)
            numbers = numbers[order]
            codes = _unpacked(batch["codes"][row], batch["places"][row])
            kept = np.full(max(int(codes.max(initial=0)), 0) + 2, -1, np.int64)
            kept[known[order]] = np.arange(len(numbers))
            here = kept[codes]  # Code -1 reads the last entry, which is always -1.
            head, tail = here[:-1], here[1:]
            both = (head >= 0) & (tail >= 0)
            pairs, which, counts = np.unique(head[both] * len(numbers) + tail[both], return_inverse=True, return_counts=True)
            places, groups = _dealt_pairs(numbers[pairs // len(numbers)], numbers[pairs % len(numbers)], counts, parts)
            longer = np.full(len(head), -1, np.int32)
            longer[both] = places[which]
            yield pa.RecordBatch.from_arrays(
                [batch["chunk"].slice(row, 1), pa.array([len(longer)]), _packed(longer), groups],
                ["chunk", "places", "codes", "groups"],
            )


def _frequent_words(relation: DataFrame, least: int) -> DataFrame:
    """``lang, word`` and the count ``a`` of words found at least ``least`` times over all chunks."""
    groups = relation.select("lang", F.explode("groups").alias("g")).select("lang", "g.*")
    return groups.groupBy("lang", "word").agg(F.sum("n").alias("a")).where(F.col("a") >= least)


def _frequent_pairs(relation: DataFrame, least: int, in_chunks: bool) -> DataFrame:
    """``head, tail``, the count ``a`` and a new ``number`` of pairs found at least ``least`` times over all chunks.

    With ``in_chunks`` there are also rows ``chunk, size, block``: the indexes and numbers of these pairs in a chunk.
    """

    def add_up(key: tuple[pa.Scalar, ...], blocks: pa.Table) -> pa.Table:
        head, tail, n = _opened(blocks["size"], blocks["block"], 3)
        order = np.lexsort((tail, head))
        head, tail = head[order], tail[order]
        new = np.append(True, (np.diff(head) != 0) | (np.diff(tail) != 0))
        first, pair = np.flatnonzero(new), np.cumsum(new) - 1
        a = np.add.reduceat(n[order], first)
        frequent = a >= least
        number = (key[0].as_py() << 32) + np.cumsum(frequent) - 1
        first = first[frequent]
        found = [pa.table([head[first], tail[first], a[frequent], number[frequent]], ["head", "tail", "a", "number"])]
        if in_chunks:
            kept, size = frequent[pair], blocks["size"].to_numpy()
            code = np.arange(len(n)) + np.repeat(blocks["first"].to_numpy() - np.cumsum(size) + size, size)
            chunk = np.repeat(blocks["chunk"].to_numpy(), size)
            known = _blocks(chunk[order[kept]], np.stack([code[order[kept]], number[pair[kept]]]))
            found.append(pa.Table.from_batches([known]).rename_columns(["chunk", "size", "block"]))
        return pa.concat_tables([schema.empty_table(), *found], promote_options="default")

    schema = pa.schema([(c, pa.int64()) for c in ("head", "tail", "a", "number", "chunk", "size")] + [("block", pa.binary())])
    return relation.select("chunk", F.inline("groups")).groupBy("part").applyInArrow(add_up, f"head long, tail long, a long, number long, chunk long, {_BLOCK}")


def _words_in_chunks(relation: DataFrame, words: DataFrame) -> DataFrame:
    """``chunk, size, block``: the indexes and numbers of the frequent words in each chunk."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk, *rows = (x.to_numpy().astype(np.int64) for x in batch.columns)
            yield _blocks(chunk, np.stack(rows))

    groups = relation.select("chunk", "lang", F.posexplode("groups").alias("code", "g"))
    known = small_or_shuffled(words.select("lang", "word", "number"), BROADCAST_PHRASES)
    found = groups.select("chunk", "lang", "code", "g.word").join(known, ["lang", "word"])
    return found.select("chunk", "code", "number").mapInArrow(pack, f"key long, {_BLOCK}").withColumnRenamed("key", "chunk")


def _with_frequent(relation: DataFrame, in_chunks: DataFrame) -> DataFrame:
    """The relation's chunks with those of their groups that are frequent, at most as many as the chunk has words."""
    frequent = in_chunks.groupBy("chunk").agg(F.collect_list(F.struct("size", "block")).alias("frequent"))
    return relation.select("chunk", "places", "codes").join(frequent, "chunk")


def _lowest_cut(words: int) -> Column:
    """The cut of a phrase of that many words with the least score, the earliest of several.

    ``heads`` and ``tails`` hold the counts of its first 1, 2, ... words and of those from the 1st, 2nd, ... on.
    """
    whole = lambda x: x.cast("decimal(20,0)")
    cuts = []
    for k in range(1, words):
        left, right = F.get("heads", F.lit(k - 1)), F.get("tails", F.lit(k))
        times, both = whole(F.col("a")) * F.lit(2_000_000).cast("decimal(7,0)"), whole(left) + whole(right)
        cuts.append(F.struct(F.call_function("div", times, both).alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")))
    return F.array_min(F.array(*cuts))


def mine_phrases(
    documents: DataFrame,
    least: int = 30,
    longest: int = 4,
    covered_percent: int = 80,
    lang: str = "lang",
    text: str = "text",
) -> DataFrame:
    """All phrases of 2 to ``longest`` words found ``least`` times or more in one language.

    ``lang, phrase, a, l, r, n, score``: ``a`` counts the phrase, ``l`` and ``r``
    the parts of its weakest cut, ``n`` all words of the language; ``score`` is
    ``2,000,000 a / (l + r)``, rounded down. A phrase is left out if it lies in a longer one
    that is found at least ``covered_percent`` % as often. Words are runs without blank
    and tab inside pieces, with A-Z in lower case. A null language is ``und``, null
    and empty texts hold no words, repeated rows count each time, and other columns are not read.
    """
    texts = documents.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    relation = saved(
        texts.mapInArrow(_word_relation, "chunk long, lang string, places long, codes binary, groups array<struct<word: string, n: bigint>>"), "zstd", CHUNKS_PER_FILE
    )
    totals = relation.select("lang", F.aggregate("groups", F.lit(0).cast("long"), lambda n, g: n + g["n"]).alias("n"))
    totals = saved(totals.groupBy("lang").agg(F.sum("n").alias("n")))

    one = F.array("a")
    words = _frequent_words(relation, least).select("lang", "word", "a", F.array("word").alias("words"), one.alias("heads"), one.alias("tails"))
    phrases = saved(words.withColumn("number", F.monotonically_increasing_id()))
    parts = (relation.agg(F.sum("places")).first()[0] or 0) // WORDS_PER_PART + 1
    in_chunks, results = _words_in_chunks(relation, phrases), []
    for length in range(2, longest + 1):
        merged = _with_frequent(relation, in_chunks).mapInArrow(
            partial(_merged_relation, parts=parts),
            "chunk long, places long, codes binary, groups array<struct<part: bigint, first: bigint, size: bigint, block: binary>>",
        )
        shorter, relation = relation, saved(merged, "zstd", CHUNKS_PER_FILE)
        discard(shorter)
        counted = saved(_frequent_pairs(relation, least, in_chunks=length < longest))
        in_chunks = counted.where(F.col("block").isNotNull()).select("chunk", "size", "block")
        heads = phrases.select(F.col("number").alias("head"), "lang", F.col("words").alias("_words"), F.col("heads").alias("_heads"))
        tails = phrases.select(F.col("number").alias("tail"), F.element_at("words", -1).alias("_last"), F.col("tails").alias("_tails"))
        longer = (
            counted.where(F.col("block").isNull())
            .join(small_or_shuffled(heads, BROADCAST_PHRASES), "head")
            .join(small_or_shuffled(tails, BROADCAST_PHRASES), "tail")
            .select(
                "lang", "head", "tail", "a", "number",
                F.concat("_words", F.array("_last")).alias("words"),
                F.concat("_heads", one).alias("heads"),
                F.concat(one, "_tails").alias("tails"),
            )
        )
        longer = saved(longer)
        if length > 2:
            results.append(_uncovered(phrases, longer, covered_percent).withColumn("cut", _lowest_cut(length - 1)))
        phrases = longer
    discard(relation)
    results.append(phrases.withColumn("cut", _lowest_cut(longest)))
    found = [x.select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score") for x in results]
    union = found[0]
    for more in found[1:]:
        union = union.unionAll(more)
    return union.join(F.broadcast(totals), "lang").select("lang", "phrase", "a", "l", "r", "n", "score")


def _uncovered(phrases: DataFrame, longer: DataFrame, percent: int) -> DataFrame:
    """Phrases that no longer one covers.

    Looking one word further is enough: a phrase of two more words lies around
    one of one more word, which is found at least as often.
    """
    around = longer.select(F.explode(F.array("head", "tail")).alias("number"), F.col("a").alias("_around"))
    most = around.groupBy("number").agg(F.max("_around").alias("_around"))
    whole = lambda x: F.col(x).cast("decimal(20,0)")
    covered = F.coalesce(whole("_around") * 100 >= whole("a") * percent, F.lit(False))
    return phrases.join(most, "number", "left").where(~covered)


def top_phrases(phrases: DataFrame, top: int = 2000) -> DataFrame:
    """The ``top`` best phrases of each language with their ``rank`` from 1 on.

    Equal scores go by count, then by the phrase's bytes.
    """
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
