"""Language-model scores by prediction by partial matching (PPM) over bytes.

Texts are read as tokens: words between ASCII white space, A-Z in lower case,
then one end mark. A text is spelled as its tokens with a blank between them,
and every byte is predicted from the ``order`` bytes before it, across blanks; a
text begins after end marks. The chance of the next byte comes from the longest
known context. A byte not seen there costs an escape (as likely as the share of
distinct followers) and is then looked up in the next shorter context, where the
bytes that the longer one would have coded are excluded.

A gram is a context and the byte after it, as one number. All grams of the
training texts stay in a Spark table, however many there are. The most common
ones are also broadcast, which saves most of the joins and changes no score.

A unigram base score with add-one smoothing goes with it. That one gives every
unknown word the same chance, as if there were only one, while the grams spell
unknown words out.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revertscope.llm.frames import saved, slices, utf8

#: The end mark. White space never occurs in a word, so no word equals it.
END = b"\n"

#: Distinct tokens that a task keeps in memory before it passes counts on or starts anew.
TOKENS_IN_MEMORY = 300_000

#: Grams that a task collects before it counts them and passes the counts on.
GRAMS_IN_MEMORY = 4_000_000

#: Grams of up to this length are few (256 to this power at most), so their counts are sent to every executor.
SHORT = 3


def tokens(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text in order, A-Z in lower case."""
    return text.lower().split()


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter[bytes] = Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["token", "n"]
        )

    for part in slices(batches):
        for text in utf8(part.column(0)):
            seen.update(tokens(text))
        seen[END] += part.num_rows
        if len(seen) > TOKENS_IN_MEMORY:
            yield rows()
            seen.clear()
    yield rows()


def count_tokens(documents: DataFrame, text: str = "text") -> DataFrame:
    """``token`` (bytes) and how often it occurs, ``n``; every row has one end mark, null texts too."""
    found = documents.select(F.col(text).cast("string")).mapInArrow(_count_tokens, "token binary, n long")
    return found.groupBy("token").agg(F.sum("n").alias("n"))


def _last(length: int) -> int:
    """The mask of a gram's last ``length`` bytes."""
    return (1 << 8 * length) - 1


def _spelled(texts: list[list[bytes]], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The grams of all bytes of some texts, given as tokens with the end mark, and how many each text has."""
    parts = [END * order + b" ".join(words) for words in texts]
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    buffer = np.frombuffer(b"".join(parts), np.uint8)
    grams = np.zeros(len(buffer) - order, np.int64)
    for i in range(order + 1):
        grams <<= 8
        grams |= buffer[i : len(grams) + i]
    own = np.ones(len(grams), bool)
    for i in range(order):  # The end marks before the next text are not coded.
        own[np.cumsum(sizes)[:-1] - order + i] = False
    return grams[own], sizes - order


def count_grams(documents: DataFrame, text: str = "text", order: int = 6) -> DataFrame:
    """``gram`` and how often it occurs, ``n``: every byte of every text after the ``order`` bytes before it."""
    if not 1 <= order <= 6:
        raise ValueError("order must be from 1 to 6")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            grams, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_pydict({"gram": grams, "n": n})

        held: list[np.ndarray] = []
        for part in slices(batches):
            held.append(_spelled([[*tokens(x), END] for x in utf8(part.column(0))], order)[0])
            if sum(map(len, held)) > GRAMS_IN_MEMORY:
                yield rows()
                held.clear()
        if held:
            yield rows()

    found = documents.select(F.col(text).cast("string")).mapInArrow(count, "gram long, n long")
    return found.groupBy("gram").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class ByteModel:
    """Per order: sorted grams (context and byte) with log10 chances, sorted contexts with log10 escapes."""

    grams: list[np.ndarray]
    chances: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]

    def scores(self, grams: np.ndarray) -> np.ndarray:
        """log10 chance of each gram's last byte after the others."""
        total = np.zeros(len(grams))
        left = np.arange(len(grams))
        for order in range(len(self.grams) - 1, -1, -1):
            keys = grams[left] & _last(order + 1)
            found, score = _look_up(self.grams[order], self.chances[order], keys)
            total[left] += score
            left = left[~found]
            total[left] += _look_up(self.contexts[order], self.escapes[order], keys[~found] >> 8)[1]
        total[left] -= math.log10(256)
        return total

    def extended(self, grams: np.ndarray, counts: np.ndarray, order: int) -> ByteModel:
        """This model with all further orders up to ``order``, from the counts of longer grams."""
        model = ByteModel(*(list(x) for x in (self.grams, self.chances, self.contexts, self.escapes)))
        for k in range(len(self.grams), order + 1):
            keys, owner = np.unique(grams & _last(k + 1), return_inverse=True)
            n = np.bincount(owner, counts, len(keys))
            contexts, owner, followers = np.unique(keys >> 8, return_inverse=True, return_counts=True)
            total = np.bincount(owner, n, len(contexts)) + followers
            # What shorter contexts give to the bytes seen here is excluded after an escape.
            left = np.maximum(1 - np.bincount(owner, 10.0 ** model.scores(keys), len(contexts)), 1e-9)
            model.grams.append(keys)
            model.chances.append(np.log10(n / total[owner]))
            model.contexts.append(contexts)
            model.escapes.append(np.log10(np.minimum(followers / total / left, 1.0)))
        return model


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each wanted number is among the sorted keys, and its value or 0."""
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = keys[at] == wanted
    return found, np.where(found, values[at], 0.0)


def score_grams(wanted: DataFrame, grams: DataFrame, order: int = 6) -> DataFrame:
    """``gram`` and ``score``, the log10 chance of its last byte after the others, for each distinct wanted one.

    ``grams`` is the table of the training texts, cheap to read again. Grams
    whose contexts end in the same bytes meet in one task, which so has all that
    their longer contexts need.
    """
    few = grams.groupBy(F.col("gram").bitwiseAND(F.lit(_last(SHORT))).alias("gram")).agg(F.sum("n").alias("n")).toArrow()
    short = ByteModel([], [], [], []).extended(few["gram"].to_numpy(), few["n"].to_numpy(), min(order, SHORT - 1))
    shared = wanted.sparkSession.sparkContext.broadcast(short)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, asked = [], [], [np.zeros(0, np.int64)]
        for batch in batches:
            keys, n = batch["gram"].to_numpy(), batch["n"].to_numpy()
            known.append(keys[n > 0])
            counts.append(n[n > 0])
            asked.append(keys[n == 0])
            if sum(map(len, asked[1:])) > max(len(asked[0]), GRAMS_IN_MEMORY // 4):  # Only distinct ones are kept.
                asked = [np.unique(np.concatenate(asked))]
        if known:
            wanted = np.unique(np.concatenate(asked))
            scores = shared.value.extended(np.concatenate(known), np.concatenate(counts), order).scores(wanted)
            yield pa.RecordBatch.from_pydict({"gram": wanted, "score": scores})

    both = grams.select("gram", "n").union(wanted.select("gram").withColumn("n", F.lit(0).cast("long")))
    return both.repartition(F.shiftright("gram", 8).bitwiseAND(F.lit(_last(SHORT)))).mapInArrow(score, "gram long, score double")


def _least_count(counts: DataFrame, most: int) -> int | None:
    """The lowest ``n`` that at most ``most`` rows reach; nothing if even the highest is too common."""
    sizes = counts.groupBy("n").agg(F.count("*").alias("rows")).toPandas().sort_values("n", ascending=False)
    fitting = sizes["n"][sizes["rows"].cumsum() <= most]
    return None if fitting.empty else int(fitting.min())


@dataclass(frozen=True)
class CommonGrams:
    """The most common grams, sorted, with their scores."""

    grams: np.ndarray
    scores: np.ndarray

    @classmethod
    def of(cls, grams: DataFrame, most: int) -> CommonGrams:
        """Those of a table that occur most often, at most ``most``."""
        least = _least_count(grams, most)
        if least is None:
            return cls(np.zeros(0, np.int64), np.zeros(0))
        context = Window.partitionBy(F.shiftright("gram", 8))
        chance = F.log10(F.col("n") / (F.sum("n").over(context) + F.count("*").over(context)))
        found = grams.select("gram", "n", chance.alias("score")).where(F.col("n") >= least).select("gram", "score").toArrow()
        by_key = np.argsort(found["gram"].to_numpy())
        return cls(found["gram"].to_numpy()[by_key], found["score"].to_numpy()[by_key])

    def of_texts(self, grams: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For at most 256 texts with ``sizes`` grams each: the sum of the scores known here, the other grams, and how many each has.

        Numbers in ascending order are looked up many times faster, as their neighbours are in the
        processor's cache. A gram leaves one byte free, which takes the number of its text along.
        """
        texts = len(sizes)
        keys = grams.astype(np.uint64) << 8 | np.repeat(np.arange(texts, dtype=np.uint64), sizes)
        keys.sort()
        grams, text = (keys >> 8).view(np.int64), (keys & 255).view(np.int64)
        first = np.flatnonzero(np.diff(grams, prepend=-1))
        times = np.diff(first, append=len(grams))
        found, scores = (np.repeat(x, times) for x in _look_up(self.grams, self.scores, grams[first]))
        others, owner = grams[~found], text[~found]
        return np.bincount(text, scores, texts), others[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=texts)


class _CommonTokens(dict[bytes, float]):
    """What common tokens add to a text's score; others add nothing and are kept in ``rare``."""

    def __missing__(self, token: bytes) -> float:
        self.rare.append(token)
        return 0.0

    def of_text(self, words: list[bytes]) -> tuple[float, list[bytes]]:
        self.rare: list[bytes] = []
        return math.fsum(map(self.__getitem__, words)), self.rare


def score_texts(
    documents: DataFrame,
    counts: DataFrame,
    grams: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    frequent: int = 100_000,
    order: int = 6,
    frequent_grams: int = 2_000_000,
) -> DataFrame:
    """Score every row: ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.

    ``counts`` and ``grams`` are the tables that :func:`count_tokens` and
    :func:`count_grams` (with the same ``order``) give for the training texts,
    cheap to read again. ``score`` is the log10 chance of the text; ``base_score``
    sums log10((c + 1) / (N + V + 1)) over them. Null and empty texts are one
    end mark. Repeated rows are scored one by one.

    At most ``frequent`` of the most common tokens and ``frequent_grams`` grams
    are broadcast. All others are joined; each of them is too rare to make a hot key.
    """
    spark = documents.sparkSession
    size = counts.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    n, v = size["n"] or 0, size["v"]
    common = counts.where(F.col("n") >= F.lit(_least_count(counts, frequent))).toPandas()
    shared = spark.sparkContext.broadcast(
        (CommonGrams.of(grams, frequent_grams), dict(zip(map(bytes, common["token"]), np.log10(common["n"].to_numpy(float) + 1).tolist(), strict=True)))
    )

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_grams, known = shared.value[0], _CommonTokens(shared.value[1])
        for part in slices(batches):
            texts = [[*tokens(x), END] for x in utf8(part["_text"])]
            scores, rare_grams, sizes = common_grams.of_texts(*_spelled(texts, order))
            logs, rare = zip(*map(known.of_text, texts), strict=True)
            yield pa.RecordBatch.from_arrays([
                part["_row"],
                pa.array([len(words) for words in texts], pa.int64()),
                pa.array(logs, pa.float64()),
                pa.array(scores),
                pa.array(rare, pa.list_(pa.binary())),
                pa.ListArray.from_arrays(pa.array([0, *np.cumsum(sizes)], pa.int32()), pa.array(rare_grams)),
            ], ["_row", "n_tokens", "common_log", "common_score", "rare", "rare_grams"])

    rows = documents.select(F.col(doc_id).alias("_row"), F.col(text).cast("string").alias("_text"))
    kind = rows.schema["_row"].dataType.simpleString()
    columns = "n_tokens long, common_log double, common_score double, rare array<binary>, rare_grams array<bigint>"
    scored = saved(rows.mapInArrow(score, f"_row {kind}, {columns}").withColumn("_key", F.monotonically_increasing_id()))
    rare = (
        scored.select("_key", F.explode("rare").alias("token")).join(counts, "token", "left")
        .groupBy("_key").agg(F.count("n").alias("found"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_log"))
    )
    asked = scored.select("_key", F.explode("rare_grams").alias("gram"))
    spelled = asked.join(score_grams(asked, grams, order), "gram").groupBy("_key").agg(F.sum("score").alias("rare_score"))
    whole = scored.withColumn("n_rare", F.size("rare")).drop("rare", "rare_grams")
    return whole.join(rare, "_key", "left").join(spelled, "_key", "left").select(
        F.col("_row").alias(doc_id),
        "n_tokens",
        (F.col("n_tokens") - F.col("n_rare") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("common_log") + F.coalesce("rare_log", F.lit(0.0)) - F.col("n_tokens") * math.log10(n + v + 1)).alias("base_score"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )
