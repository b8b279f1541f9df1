"""Text quality by a factorisation machine.

A text is described by hashed words, by statistics of its structure and by any
metadata columns the caller names. Every feature has a weight and a short
vector; each pair of features present adds the product of their vectors, so
that, say, many symbols may count differently in short lines. The sum over all
pairs takes linear time, as half of (square of the sum minus sum of the squares).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revertscope.llm.frames import slices, utf8

WORD_BITS = 15
#: Words take the first buckets, structure and metadata the last ones.
WORDS = 1 << WORD_BITS
SIZE = WORDS + 4096

LETTER, UPPER, DIGIT, SPACE = (
    np.array([f(c) for c in range(256)], bool)
    for f in (
        lambda c: 65 <= c <= 90 or 97 <= c <= 122 or c >= 128,
        lambda c: 65 <= c <= 90,
        lambda c: 48 <= c <= 57,
        lambda c: c == 32 or 9 <= c <= 13,
    )
)


@dataclass(frozen=True)
class FactorisationMachine:
    """``bias``, one weight per feature and one row of factors per feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, index: np.ndarray, value: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Scores of texts whose features lie one after another, each text with one at least."""
        v = self.factors[index] * value[:, None]
        sums = np.add.reduceat(v, starts)
        squares = np.add.reduceat((v * v).sum(axis=1), starts)
        return self.bias + np.add.reduceat(self.weights[index] * value, starts) + 0.5 * ((sums * sums).sum(axis=1) - squares)


def _level(share: float) -> int:
    """Eight bins for a share from 0 to 1, narrow near 0."""
    return min(7, int(8 * share**0.5))


def features(text: bytes, metadata: Sequence[object] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers, ascending, and their values; the empty text has its structure only."""
    words = text.lower().split()
    b = np.frombuffer(text, np.uint8)
    size, n = max(len(b), 1), max(len(words), 1)
    blank = int(SPACE[b].sum())
    letters, upper, digits = int(LETTER[b].sum()), int(UPPER[b].sum()), int(DIGIT[b].sum())
    lines = [x for x in text.split(b"\n") if x.strip()]
    hashed = np.fromiter(map(crc32, words), np.int64, len(words)) & (WORDS - 1)
    index, times = np.unique(hashed, return_counts=True)
    structure = [
        len(words).bit_length(),
        _level(upper / max(letters, 1)),
        _level(digits / size),
        _level((len(b) - blank - letters - digits) / size),
        min(15, (len(b) - blank) // n),
        _level(1 - len(set(words)) / n),
        _level(1 - len(set(lines)) / max(len(lines), 1)),
        min(15, len(words) // max(len(lines), 1) // 4),
    ]
    own = [WORDS + 32 * i + x for i, x in enumerate(structure)]
    own += [WORDS + 1024 + crc32(f"{i}={x}".encode()) % 3072 for i, x in enumerate(metadata)]
    value = np.log1p(times)
    value /= max(float(np.linalg.norm(value)), 1e-9)
    return np.concatenate([index, own]).astype(np.int64), np.concatenate([value, np.full(len(own), 0.5)]).astype(np.float32)


def _rows(part: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray]]:
    extra = [part[c].to_pylist() for c in part.schema.names if c.startswith("_meta")]
    return [features(x, [m[i] for m in extra]) for i, x in enumerate(utf8(part["_text"]))]


def _category(documents: DataFrame, name: str) -> Column:
    """Metadata as text; numbers by their size, in steps of half a power of two, so that unseen ones fall among known ones."""
    value = F.col(name)
    if isinstance(documents.schema[name].dataType, T.NumericType):
        value = F.signum(value) * F.floor(2 * F.log2(F.abs(value.cast("double")) + 1))
    return value.cast("string")


def _described(documents: DataFrame, text: str, metadata: Sequence[str]) -> list:
    return [F.col(text).cast("string").alias("_text"), *(_category(documents, c).alias(f"_meta{i}") for i, c in enumerate(metadata))]


def fit_quality_model(
    labelled: DataFrame,
    label: str = "quality",
    text: str = "text",
    metadata: Sequence[str] = (),
    rank: int = 8,
    epochs: int = 8,
    rate: float = 0.1,
    decay: float = 2e-4,
) -> FactorisationMachine:
    """Fit to the 0/1 column ``label`` by Adagrad on the logistic loss; rows with a null label are ignored.

    Features are made on the executors; the fit itself holds them in memory, so
    pass a bounded sample. A fifth of it only serves to scale the scores to
    chances. Without rows the machine gives every text 0.5.
    """

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = _rows(part)
            yield pa.RecordBatch.from_arrays(
                [part["_label"], pa.array([i.astype(np.int32) for i, _ in found], pa.list_(pa.int32())),
                 pa.array([v for _, v in found], pa.list_(pa.float32()))], ["label", "index", "value"])

    rows = labelled.where(F.col(label).isNotNull()).select(F.col(label).cast("double").alias("_label"), *_described(labelled, text, metadata))
    sample = rows.mapInArrow(describe, "label double, index array<int>, value array<float>").toArrow()
    y = sample["label"].to_numpy()
    random = np.random.default_rng(7)
    w, v = np.zeros(SIZE, np.float32), random.normal(0, 0.05, (SIZE, rank)).astype(np.float32)
    if not len(y):
        return FactorisationMachine(0.0, w, np.zeros_like(v))
    mean = float(np.clip(y.mean(), 0.01, 0.99))
    machine = FactorisationMachine(float(np.log(mean / (1 - mean))), w, v)
    lists = [sample[c].combine_chunks() for c in ("index", "value")]
    ends = lists[0].offsets.to_numpy()
    index, value = (x.flatten().to_numpy() for x in lists)

    def rows_of(docs: np.ndarray) -> tuple[np.ndarray, ...]:
        sizes = ends[docs + 1] - ends[docs]
        starts = np.cumsum(sizes) - sizes
        at = np.repeat(ends[docs] - starts, sizes) + np.arange(sizes.sum())
        return index[at], value[at], starts, sizes

    mixed = random.permutation(len(y))
    aside, fitted = np.split(mixed, [len(y) // 5])
    w_seen, v_seen = np.full(SIZE, 1e-2, np.float32), np.full((SIZE, rank), 1e-2, np.float32)
    for _ in range(epochs):
        order = random.permutation(fitted)
        for start in range(0, len(order), 64):
            docs = order[start : start + 64]
            i, x, starts, sizes = rows_of(docs)
            error = 1 / (1 + np.exp(-machine.logits(i, x, starts))) - y[docs]
            step = (np.repeat(error, sizes) * x).astype(np.float32)
            vx = v[i] * x[:, None]
            pull = step[:, None] * (np.repeat(np.add.reduceat(vx, starts), sizes, axis=0) - vx)
            used, owner = np.unique(i, return_inverse=True)
            gw = np.bincount(owner, step, len(used)).astype(np.float32) / len(docs) + decay * w[used]
            gv = np.stack([np.bincount(owner, pull[:, k], len(used)) for k in range(rank)], 1).astype(np.float32) / len(docs) + decay * v[used]
            w_seen[used] += gw * gw
            v_seen[used] += gv * gv
            w[used] -= rate * gw / np.sqrt(w_seen[used])
            v[used] -= rate * gv / np.sqrt(v_seen[used])
    if not len(aside):
        return machine
    slope, shift = _calibration(machine.logits(*rows_of(aside)[:3]), y[aside])
    return FactorisationMachine(slope * machine.bias + shift, slope * w, np.sqrt(slope, dtype=np.float32) * v)


def _calibration(logits: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn logits into chances of label 1 (Platt's scaling, by Newton steps)."""
    ones = y.sum()
    goal = np.where(y > 0, (ones + 1) / (ones + 2), 1 / (len(y) - ones + 2))
    x, at = np.stack([logits, np.ones(len(y))], 1).astype(float), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ at))
        slope = x.T @ (goal - p) - 1e-3 * (at - [1, 0])
        at = at + np.clip(np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope), -1, 1)
    return float(max(at[0], 0.1)), float(at[1])


def score_quality(
    documents: DataFrame, model: FactorisationMachine, doc_id: str = "doc_id", text: str = "text", metadata: Sequence[str] = ()
) -> DataFrame:
    """``doc_id`` and ``score``, the chance of label 1, for every row; null texts count as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = _rows(part)
            sizes = np.fromiter((len(i) for i, _ in found), np.int64, len(found))
            logits = shared.value.logits(
                np.concatenate([i for i, _ in found]), np.concatenate([v for _, v in found]), np.cumsum(sizes) - sizes
            )
            yield pa.RecordBatch.from_arrays([part[0], pa.array(1 / (1 + np.exp(-logits.astype(float))))], [doc_id, "score"])

    kind = documents.schema[doc_id].dataType.simpleString()
    return documents.select(F.col(doc_id), *_described(documents, text, metadata)).mapInArrow(score, f"`{doc_id}` {kind}, score double")
