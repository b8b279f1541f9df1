"""Reverts of two editors on one article within a time window, brought together in blocks.

The reverts of a crowded article are split into parts by editor, and every two parts
meet in one block; small articles share blocks. So any two editors
meet in exactly one block with all their reverts, and what they have in common is
complete there: neither the pairs nor partial counts are ever shuffled. Only the
reverts are, once for each part of their article. Both the number of parts and their size
grow with the square root of the article's reverts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revertscope.functions.timestamps import epoch_micros

#: Reverts up to which an article stays whole. One with n times as many is split into sqrt(n) parts.
REVERTS_PER_PART = 10_000

#: Pairs that a task forms at a time; only two editors with more form more.
PAIRS_AT_A_TIME = 500_000

#: Numbers that may be left unused for each pair when the pairs of editors are numbered.
GAPS_PER_PAIR = 8

#: Rows handed back at a time.
ROWS_PER_BATCH = 50_000

#: Reads a block's rows, the numbers of each pair's two reverts, the number of its two editors' case and a
#: bound of these numbers. The first reverts in the pairs of a case are all by the same editor, and its last pair
#: has its latest revert. :func:`by_name` puts two reverts into the order of their editors' names.
Summary = Callable[[pa.Table, np.ndarray, np.ndarray, np.ndarray, int], pa.Table]


def _in_blocks(reverts: DataFrame, per_part: int) -> DataFrame:
    """Copies of the reverts with their block's key ``_crowd, _i, _j`` and which of its two parts they are in."""
    sizes = reverts.groupBy("article").agg(F.count(F.lit(1)).alias("_n"))
    packs = sizes.agg((F.coalesce(F.sum("_n"), F.lit(0)) / per_part + 1).cast("long")).scalar()
    crowded = sizes.where(F.col("_n") > per_part).select("article", F.ceil(F.sqrt(F.col("_n") / per_part)).alias("_parts"))
    dealt = reverts.join(F.broadcast(crowded), "article", "left")
    pack = F.pmod(F.xxhash64("article"), packs)
    part = F.when(F.col("_parts").isNull(), pack).otherwise(F.pmod(F.xxhash64("user"), F.col("_parts")))
    others = F.when(F.col("_parts").isNull(), F.array(pack)).otherwise(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))
    copies = dealt.select(*reverts.columns, F.when(F.col("_parts").isNotNull(), F.xxhash64("article")).alias("_crowd"), part.alias("_part"), F.explode(others).alias("_other"))
    return copies.select(
        *reverts.columns, "_crowd", F.least("_part", "_other").alias("_i"), F.greatest("_part", "_other").alias("_j"),
        (F.col("_part") <= F.col("_other")).alias("_first"), (F.col("_part") >= F.col("_other")).alias("_second"),
    )


def _codes(names: pa.ChunkedArray) -> np.ndarray:
    """The place of each name among all names in code point order."""
    encoded = names.combine_chunks().dictionary_encode()
    places = np.empty(len(encoded.dictionary), np.int64)
    places[np.argsort(np.array([x.encode() for x in encoded.dictionary.to_pylist()], object))] = np.arange(len(places))
    return places[encoded.indices.to_numpy()]


def _pairs(rows: pa.Table, window_us: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Row numbers ``x, y`` of all pairs in a block with the number of their case, all pairs of a case together."""
    article, name, us = _codes(rows["article"]), rows["_name"].to_numpy(), rows["_us"].to_numpy()
    found, editor = np.unique(article * (name.max() + 1) + name, return_inverse=True)
    order = np.lexsort((us, article))
    # One time line for all articles: a gap longer than the window may as well be just longer.
    gaps = np.minimum(np.diff(us[order]), window_us + 1)
    gaps[np.diff(article[order]) != 0] = window_us + 1
    at = np.empty(len(order), np.int64)
    at[order] = np.concatenate([[0], np.cumsum(gaps)])

    first, second = (order[rows[side].to_numpy()[order]] for side in ("_first", "_second"))
    same_part = len(first) == len(second) == len(rows)
    # An editor's cases are numbered by the others of the article, who follow each other.
    others, crew = np.unique(editor[second]), found // (name.max() + 1)
    start = np.searchsorted(crew[others], crew, "left")
    count = np.searchsorted(crew[others], crew, "right") - start

    def formed(anchors: np.ndarray, partners: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
        partner = np.searchsorted(others, editor[partners])
        low = np.searchsorted(at[partners], at[anchors] - window_us, "left")
        sizes = np.searchsorted(at[partners], at[anchors] + window_us, "right") - low
        before = np.concatenate([[0], np.cumsum(sizes)])
        # Cut only between editors.
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(editor[anchors])) + 1, [len(anchors)]])
        numbers = np.concatenate([[0], np.cumsum(count[editor[anchors[cuts[:-1]]]])])
        base = np.repeat(numbers[:-1], np.diff(cuts)) - start[editor[anchors]]
        done = 0
        while done < len(cuts) - 1:
            upto = max(done + 1, np.searchsorted(before[cuts], before[cuts[done]] + PAIRS_AT_A_TIME, "right") - 1)
            part, since = slice(cuts[done], cuts[upto]), numbers[done]
            cases, pairs = int(numbers[upto] - since), int(before[cuts[upto]] - before[cuts[done]])
            done = upto
            if pairs > PAIRS_AT_A_TIME:
                # One busy editor, who meets the others in several groups.
                met, group = np.unique(partner, return_inverse=True)
                groups = min(len(met), -(-pairs // PAIRS_AT_A_TIME))
                if groups > 1:
                    for i in range(groups):
                        yield from formed(anchors[part], partners[group % groups == i])
                    continue
            steps = np.arange(pairs) + np.repeat(low[part] - before[part] + before[part.start], sizes[part])
            x, y, other = np.repeat(anchors[part], sizes[part]), partners[steps], partner[steps]
            case = np.repeat(base[part] - since, sizes[part]) + other
            if same_part:
                # Both editors meet each other here.
                once = np.repeat(editor[anchors[part]], sizes[part]) < other
                x, y, case = x[once], y[once], case[once]
            if cases > GAPS_PER_PAIR * len(case):
                numbered, case = np.unique(case, return_inverse=True)
                cases = len(numbered)
            yield x, y, case, cases

    yield from formed(first[np.argsort(editor[first], kind="stable")], second)


def by_name(rows: pa.Table, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The reverts of each pair in the order of their editors' names."""
    name = rows["_name"].to_numpy()
    swapped = name[x] > name[y]
    return np.where(swapped, y, x), np.where(swapped, x, y)


def last_pairs(case: np.ndarray, cases: int) -> np.ndarray:
    """For each case the place of its last pair, 0 if it has none."""
    places = np.zeros(cases, np.int64)
    places[case] = np.arange(len(case))
    return places


def summarised_pairs(
    reverts: DataFrame, window_us: int, summary: Summary, schema: str, per_part: int = REVERTS_PER_PART, totals: Sequence[str] | None = None
) -> DataFrame:
    """What ``summary`` finds in the pairs of ``reverts`` at most the window apart, by two editors on one article.

    Reverts have an ``article``, ``user`` and ``timestamp``; rows in which one is NULL form no pairs. ``summary``
    gets all pairs of two editors in one call, along with those of other editors. With ``totals``, rows that are
    alike but for these columns become one, with their sums.
    """
    named = reverts.dropna(subset=["article", "user", "timestamp"])
    keys = ["_crowd", "_i", "_j"]

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).combine_chunks()
        rows = rows.append_column("_name", pa.array(_codes(rows["user"])))
        for x, y, case, cases in _pairs(rows, window_us):
            if len(x):
                yield from summary(rows, x, y, case, cases).to_batches(ROWS_PER_BATCH)

    # The work grows with the pairs, not with the bytes shuffled, so partitions must not be merged for being small.
    partitions = int(reverts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = _in_blocks(named, per_part).repartition(partitions, *keys)
    if totals is not None:
        alike = [c for c in blocks.columns if c not in totals]
        blocks = blocks.groupBy(*alike).agg(F.count(F.lit(1)).alias("_copies"), *[F.sum(c).alias(c) for c in totals])
    return blocks.withColumn("_us", epoch_micros(F.col("timestamp"))).groupBy(*keys).applyInArrow(summarise, schema)


def pair_counts(
    reverts: DataFrame, window_us: int, weights: Sequence[str], daily: bool = False, per_part: int = REVERTS_PER_PART, at_least: int = 1
) -> DataFrame:
    """``article, user_a, user_b`` and, for each weight, the ``pairs_<weight>`` and their latest time ``last_<weight>``.

    A revert counts as often as its weight, a whole number, says. The time is NULL where a weight leaves no pair. Editors with fewer
    than ``at_least`` pairs by every weight are left out. With ``daily`` there is one row for each ``day`` of ``user_a``'s reverts.
    """

    def count(rows: pa.Table, x: np.ndarray, y: np.ndarray, case: np.ndarray, cases: int) -> pa.Table:
        us = rows["_us"].to_numpy()
        if daily:
            x, y = by_name(rows, x, y)
            day = us[x] // 86_400_000_000
            found, case = np.unique(case * (np.ptp(day) + 1) + day - day.min(), return_inverse=True)
            cases = len(found)
        pairs, last = {}, {}
        for weight in weights:
            w = rows[weight].to_numpy()
            each = w[x] * w[y] if (w != 1).any() else None
            pairs[weight] = np.bincount(case, each, cases)
            if (w > 0).all():
                last[weight] = last_pairs(case, cases)
            else:
                counted = np.flatnonzero(each)
                last[weight] = np.append(counted, 0)[last_pairs(case[counted], cases)]
        found = np.flatnonzero(np.logical_or.reduce([n >= max(at_least, 1) for n in pairs.values()]))
        pairs, last = ({w: values[w][found] for w in weights} for values in (pairs, last))
        # Any pair of a case tells the names of its editors.
        pair = np.max([np.where(pairs[w] > 0, last[w], 0) for w in weights], axis=0)
        a, b = by_name(rows, x[pair], y[pair])
        named = {"article": rows["article"].take(a), "user_a": rows["user"].take(a), "user_b": rows["user"].take(b)}
        if daily:
            named["day"] = pa.array((us[a] // 86_400_000_000).astype(np.int32)).cast(pa.date32())
        for weight in weights:
            n, pair = pairs[weight].astype(np.int64), last[weight]
            named |= {f"pairs_{weight}": n, f"last_{weight}": pa.array(np.maximum(us[x[pair]], us[y[pair]]), mask=n == 0).cast(pa.timestamp("us"))}
        return pa.table(named)

    counted = "".join(f", pairs_{w} long, last_{w} timestamp_ntz" for w in weights)
    schema = f"article string, user_a string, user_b string{', day date' if daily else ''}{counted}"
    return summarised_pairs(reverts.select("article", "user", "timestamp", *weights), window_us, count, schema, per_part, totals=weights)
