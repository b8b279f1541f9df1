"""Per-key, time-ordered window computations that stay parallel on hot keys.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task; with
one article or one bot holding a large share of all reverts that task becomes
the whole job. The helpers here partition by ``(key, time bucket)`` instead:

* :func:`sequence_in_key` (previous row, burst start, burst number) runs the
  ordered window inside each bucket, then stitches buckets together from a
  small per-``(key, bucket)`` summary: the last row of the previous bucket and
  the running number of bursts before it.
* :func:`rolling_count` copies each row once more into the next bucket as
  context, so a window of ``[t - w, t]`` never needs more than two buckets.

NULL key values form a group of their own, as in ``GROUP BY``. Keys are
carried as (value-or-default, is-null) pairs so that the stitching join is an
ordinary equi-join on the window's own partitioning and needs no reshuffle of
the large side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revertscope.functions.timestamps import MICROS_PER_DAY, epoch_micros


def _null_safe_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    names: list[str] = []
    for i, k in enumerate(keys):
        v, n = f"_kv{i}", f"_kn{i}"
        df = df.withColumn(v, F.coalesce(df[k], F.lit("").cast(df.schema[k].dataType)))
        df = df.withColumn(n, df[k].isNull())
        names += [v, n]
    return df, names


def sequence_in_key(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tiebreak: Sequence[str] = (),
    gap_micros: int | None = None,
    bucket_micros: int = MICROS_PER_DAY,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add ``prev_<ts>`` and, with ``gap_micros``, ``new_group`` and ``group_id``.

    Rows are ordered by ``ts`` then ``tiebreak`` (NULLs last) within each key;
    ``ts`` must not be NULL. ``prev_<ts>`` is the previous row's ``ts`` (NULL for a key's first
    row); each column in ``carry`` also gets a ``prev_<col>`` from the same row.
    ``new_group`` is 1 for a key's first row or when the gap to the previous
    row is strictly greater than ``gap_micros``; ``group_id`` is the running
    sum of ``new_group``, so bursts are numbered 1, 2, ... per key.
    """
    df, kcols = _null_safe_keys(df, keys)
    df = df.withColumn("_us", epoch_micros(F.col(ts)))
    df = df.withColumn("_b", F.floor(F.col("_us") / F.lit(bucket_micros)))
    part = [*kcols, "_b"]
    # Tie-break columns sort ascending with NULLs last.
    order = [F.col("_us")]
    for c in tiebreak:
        order += [F.col(c).isNull(), F.col(c)]
    w_in = Window.partitionBy(*part).orderBy(*order)
    prev_cols = [ts, *carry]
    for c in prev_cols:
        df = df.withColumn(f"_pin_{c}", F.lag(c).over(w_in))
    df = df.withColumn("_pin_us", F.lag("_us").over(w_in))
    first = F.col("_pin_us").isNull()
    if gap_micros is not None:
        inner = F.when(~first & (F.col("_us") - F.col("_pin_us") > F.lit(gap_micros)), 1).otherwise(0)
        df = df.withColumn("_inner", inner)
        df = df.withColumn(
            "_run_in", F.sum("_inner").over(w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        )

    # One row per (key, bucket): where the bucket starts and ends, and how many
    # bursts start inside it after its first row.
    last_row = F.max_by(F.struct(*[F.col(c) for c in prev_cols]), F.struct(*order))
    aggs = [F.min("_us").alias("_first_us"), F.max("_us").alias("_last_us"), last_row.alias("_last")]
    if gap_micros is not None:
        aggs.append(F.sum("_inner").alias("_inner_new"))
    summary = df.groupBy(*part).agg(*aggs)
    w_key = Window.partitionBy(*kcols).orderBy("_b")
    summary = summary.withColumn("_prev_last_us", F.lag("_last_us").over(w_key)).withColumn(
        "_prev_last", F.lag("_last").over(w_key)
    )
    stitch = [*part, "_prev_last"]
    if gap_micros is not None:
        first_new = F.when(
            F.col("_prev_last_us").isNull() | (F.col("_first_us") - F.col("_prev_last_us") > F.lit(gap_micros)), 1
        ).otherwise(0)
        summary = summary.withColumn("_first_new", first_new)
        summary = summary.withColumn(
            "_offset",
            F.coalesce(
                F.sum(F.col("_first_new") + F.col("_inner_new")).over(
                    w_key.rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        stitch += ["_first_new", "_offset"]

    out = df.join(summary.select(*stitch), on=part, how="inner")
    for c in prev_cols:
        out = out.withColumn(f"prev_{c}", F.when(first, F.col(f"_prev_last.{c}")).otherwise(F.col(f"_pin_{c}")))
    if gap_micros is not None:
        out = out.withColumn("new_group", F.when(first, F.col("_first_new")).otherwise(F.col("_inner")).cast("int"))
        out = out.withColumn("group_id", (F.col("_offset") + F.col("_first_new") + F.col("_run_in")).cast("long"))
    helper = [c for c in out.columns if c.startswith("_")]
    return out.drop(*helper)


def rolling_count(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    window_micros: int,
    name: str = "rolling_count",
) -> DataFrame:
    """Add ``name``: rows of the same key with time in ``[ts - window, ts]``.

    Both ends are inclusive; the row itself and rows at the same instant count.
    Buckets are ``window_micros`` wide and each row is also copied, as a
    context row holding only key and time, into the following bucket, so every
    frame lies inside one ``(key, bucket)`` partition.
    """
    if window_micros <= 0:
        raise ValueError("window_micros must be positive")
    payload = list(df.columns)
    df, kcols = _null_safe_keys(df, keys)
    df = df.withColumn("_us", epoch_micros(F.col(ts)))
    b = F.floor(F.col("_us") / F.lit(window_micros))
    # One scan: every row is emitted as itself and as a context copy for the
    # next bucket; the copy keeps only the key and the time.
    copies = F.explode(
        F.array(
            F.struct(b.alias("b"), F.lit(True).alias("real")),
            F.struct((b + 1).alias("b"), F.lit(False).alias("real")),
        )
    ).alias("_e")
    both = df.select(*payload, *kcols, "_us", copies).select(
        *[F.when(F.col("_e.real"), F.col(c)).alias(c) for c in payload],
        *kcols,
        "_us",
        F.col("_e.b").alias("_b"),
        F.col("_e.real").alias("_real"),
    )
    w = Window.partitionBy(*kcols, "_b").orderBy("_us").rangeBetween(-window_micros, 0)
    out = both.withColumn(name, F.count(F.lit(1)).over(w)).where(F.col("_real"))
    helper = [c for c in out.columns if c.startswith("_")]
    return out.drop(*helper)


def interval_micros(value: int | float, unit: str) -> int:
    """Whole microseconds of ``value`` seconds, minutes, hours or days."""
    factor = {"seconds": 1, "minutes": 60, "hours": 3600, "days": 86400}[unit]
    return int(round(value * factor * 1_000_000))

