"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed letter n-gram counts (pairs and triples of
UTF-8 bytes, case folded, everything but letters read as a blank), damped by a
logarithm, weighted by inverse document frequency and scaled to length one. A
language is described by a few centroids, found by clustering a bounded sample
of its texts on the sphere. A text gets the language of the most similar
centroid; one that is far from all of them is rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revertscope.llm.frames import slices, utf8

UNDETERMINED = "und"
BITS = 12
SIZE = 1 << BITS

#: Letters in lower case, bytes of non-ASCII letters as they are, all else a blank.
LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """``weights``: per n-gram bucket; ``centroids``: rows of length one; ``radii``: least similarity."""

    languages: list[str]
    weights: np.ndarray
    centroids: np.ndarray
    radii: np.ndarray


def _buckets(text: bytes) -> np.ndarray:
    """The hash buckets of a text's byte pairs and triples, blanks at both ends included."""
    b = np.frombuffer(b" " + b" ".join(text.translate(LETTERS).split()) + b" ", np.uint8).astype(np.uint32)
    pairs = b[:-1] << 8 | b[1:]
    grams = np.concatenate([pairs | np.uint32(1 << 24), pairs[:-1] << 8 | b[2:]]) if len(b) > 2 else pairs
    return grams * np.uint32(2654435761) >> np.uint32(32 - BITS)


def _counts(texts: list[bytes]) -> np.ndarray:
    return np.stack([np.bincount(_buckets(x), minlength=SIZE) for x in texts]).astype(np.float32)


def _vectors(texts: list[bytes], weights: np.ndarray) -> np.ndarray:
    x = np.log1p(_counts(texts)) * weights
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _document_frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen, docs = np.zeros(SIZE, np.int64), 0
    for part in slices(batches):
        seen += (_counts(utf8(part["text"])) > 0).sum(axis=0)
        docs += part.num_rows
    yield pa.RecordBatch.from_pydict({"bucket": np.arange(-1, SIZE), "docs": np.concatenate([[docs], seen])})


def _cluster(x: np.ndarray, clusters: int, rounds: int) -> np.ndarray:
    """Spherical k-means; starts from mutually distant rows, so it needs no random numbers."""
    chosen = [int(np.argmax(x @ x.mean(axis=0)))]
    while len(chosen) < min(clusters, len(x)):
        chosen.append(int(np.argmin((x @ x[chosen].T).max(axis=1))))
    centres = x[chosen]
    for _ in range(rounds):
        nearest = np.argmax(x @ centres.T, axis=1)
        sums = np.stack([x[nearest == k].sum(axis=0) if (nearest == k).any() else c for k, c in enumerate(centres)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


def fit_language_model(
    labelled: DataFrame,
    sample_per_language: int = 1500,
    clusters: int = 4,
    rounds: int = 8,
    slack: float = 0.5,
) -> LanguageModel:
    """Learn from ``labelled(doc_id, text, lang)``; rows without text or language are ignored.

    N-gram document frequencies come from all rows. The centroids of a language
    come from about ``sample_per_language`` of its rows, chosen by a hash of
    their id. A text is in reach of a centroid if its similarity is at least
    ``slack`` times that of nearly all (99.9 %) sampled texts of the language.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    found = (
        rows.select("text").mapInArrow(_document_frequencies, "bucket long, docs long")
        .groupBy("bucket").agg(F.sum("docs").alias("docs")).toPandas().set_index("bucket")["docs"]
    )
    if not found.get(-1, 0):
        return LanguageModel([], np.ones(SIZE, np.float32), np.zeros((0, SIZE), np.float32), np.zeros(0))
    weights = np.log((1 + found[-1]) / (1 + found.reindex(range(SIZE)).to_numpy())).astype(np.float32) + np.float32(0.1)

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        x = _vectors([t.encode() for t in group["text"]], weights)
        centres = _cluster(x, clusters, rounds)
        radius = slack * float(np.quantile((x @ centres.T).max(axis=1), 0.001))
        return pd.DataFrame({"lang": group["lang"].iloc[0], "radius": radius, "centroid": list(centres.tolist())})

    rates = rows.groupBy("lang").agg((F.lit(1e6 * sample_per_language) / F.count("*")).alias("_rate"))
    sample = rows.join(F.broadcast(rates), "lang").where(
        F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1_000_000)) < F.col("_rate")
    )
    learned = (
        sample.groupBy("lang").applyInPandas(centroids, "lang string, radius double, centroid array<float>")
        .toPandas().sort_values("lang", kind="stable")
    )
    if learned.empty:
        return LanguageModel([], weights, np.zeros((0, SIZE), np.float32), np.zeros(0))
    return LanguageModel(
        learned["lang"].tolist(), weights,
        np.array(learned["centroid"].tolist(), np.float32), learned["radius"].to_numpy(),
    )


def identify_language(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_rejected`` to every row.

    ``lang_score`` is the cosine with the nearest centroid. ``lang_pred`` is
    ``und`` with score 0, and the row is rejected, if the text is null or has no
    letter, or if the model knows no language. Columns of these names are replaced.
    """
    share = documents.sparkSession.sparkContext.broadcast(model)

    names = ["lang_pred", "lang_score", "lang_rejected"]
    kept = documents.drop(*names)
    wordy = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))

    @F.pandas_udf("lang_pred string, lang_score double, near boolean")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        m, out = share.value, []
        for start in range(0, len(texts), 256):
            x = _vectors([t.encode() for t in texts.iloc[start : start + 256]], m.weights)
            likeness = x @ m.centroids.T
            best = likeness.argmax(axis=1)
            top = likeness[np.arange(len(best)), best].astype(float)
            out.append(pd.DataFrame({
                "lang_pred": [m.languages[k] for k in best],
                "lang_score": np.clip(top, 0, 1), "near": top >= m.radii[best],
            }))
        return pd.concat(out) if out else pd.DataFrame({"lang_pred": [], "lang_score": [], "near": []})

    if not model.languages:
        return kept.select("*", F.lit(UNDETERMINED).alias(names[0]), F.lit(0.0).alias(names[1]), F.lit(True).alias(names[2]))
    return (
        kept.withColumn("_near", nearest(F.coalesce(F.col(text), F.lit(""))))
        .select(
            *[F.col(f"`{c}`") for c in kept.columns],
            F.when(wordy, F.col("_near.lang_pred")).otherwise(UNDETERMINED).alias(names[0]),
            F.when(wordy, F.col("_near.lang_score")).otherwise(0.0).alias(names[1]),
            (~(wordy & F.col("_near.near"))).alias(names[2]),
        )
    )
