"""Quality rules on texts, judged per host as well as per document.

Each document is measured and held against a few rules. A host's failure rate
under a rule says more than one text does, but is noise for a host with few
documents. So rates are shrunk towards the mean of all hosts with a beta prior
whose strength is estimated from how much the hosts differ. Documents of hosts
with a high shrunk rate are rejected along with those that fail by themselves.
Repeated lines are common in good texts too, and a text with somewhat many symbols
may be about them. Such signs do not reject a document by themselves: they raise the
odds of its host, so the same text may stay on a good host and go on a bad one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revertscope.llm.frames import small_or_shuffled
from revertscope.llm.words import WORD, let, shingle_hashes, words

MIN_WORDS = 50
#: Percentages that a text must not exceed.
MAX_REPEATED_WORDS = 50
MAX_SYMBOLS = 10
MAX_DUPLICATE_LINES = 30
#: A host on which more than this share of the texts fails one rule is rejected as a whole.
MAX_HOST_RATE = 0.8

RULES = {
    "few_words": lambda: F.col("n_words") < MIN_WORDS,
    "repeated_words": lambda: 100 * F.col("n_repeat_words") > MAX_REPEATED_WORDS * F.col("n_words"),
    "many_symbols": lambda: 100 * F.col("n_symbols") > MAX_SYMBOLS * F.col("word_chars"),
    "duplicate_lines": lambda: 100 * F.col("n_dup_lines") > MAX_DUPLICATE_LINES * F.col("n_lines"),
}
#: Rules that reject a document by themselves; ``base_failed`` tells of the first ones.
BASE_RULES = ("few_words", "repeated_words")
REJECTING_RULES = (*BASE_RULES, "many_symbols")

#: Signs of a bad text and how many times more likely they make it to be one.
SIGNS = {
    "some_symbols": (lambda: 200 * F.col("n_symbols") > MAX_SYMBOLS * F.col("word_chars"), 8.0),
    "duplicate_lines": (RULES["duplicate_lines"], 2.0),
}


def _repeated_words(found: Column) -> Column:
    """How many words lie in a three-word window that the text has twice or more."""

    def count(hashes: Column) -> Column:
        def covered(windows: Column) -> Column:
            """``windows`` are pairs of hash and place, sorted; equal windows are neighbours."""
            again = F.filter(
                windows,
                lambda x, i: F.coalesce(x["h"] == F.get(windows, i + 1)["h"], F.lit(False))
                | F.coalesce(x["h"] == F.get(windows, i - 1)["h"], F.lit(False)),
            )
            start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
            return F.aggregate(
                F.array_sort(F.transform(again, lambda x: x["i"])), start,
                lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"],
            )

        places = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(F.sort_array(places), covered))

    return let(shingle_hashes(found, 3), count)


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words`` to every row.

    ``word_chars`` counts code points in words; lines without a word do not
    count; ``n_dup_lines`` are lines equal to an earlier one. A null text has
    none of anything. Columns of these names are replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    by_word = let(words(content), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words"),
    ))
    by_line = let(F.filter(F.split(content, "\n", -1), lambda x: x.rlike(WORD)), lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ))
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    kept = documents.drop(*(c for c in names if c != text))
    symbols = F.length(F.regexp_replace(content, r"[^#*$%&|<>]+", "")).cast("long")
    found = kept.withColumns({"_words": by_word, "_lines": by_line, "n_symbols": symbols})
    return found.select(
        *(F.col(f"`{c}`") for c in kept.columns), "_words.n_words", "_words.word_chars", "n_symbols",
        "_lines.n_lines", "_lines.n_dup_lines", "_words.n_repeat_words",
    )


def fails_any(rules: Iterable[str]) -> Column:
    """Whether a measured row fails one of the named rules."""
    first, *more = (RULES[name]() for name in rules)
    for rule in more:
        first = first | rule
    return first


def rejected_hosts(measured: DataFrame, host: str = "source", limit: float = MAX_HOST_RATE) -> DataFrame:
    """The hosts of :func:`host_rates` whose shrunk failure rate exceeds ``limit`` under some rule."""
    return host_rates(measured, host).where(F.col("rate") > limit)


def host_rates(measured: DataFrame, host: str = "source") -> DataFrame:
    """Shrunk failure rates: the highest one under any rule as ``rate``, and ``bad``, that of texts rejected by themselves.

    Rows without a host belong to none; the row with a null ``host`` has the mean of
    all for them. Reads ``measured`` once, and the table of hosts twice.
    """
    rules = {**RULES, "rejected": lambda: fails_any(REJECTING_RULES)}
    fails = [F.sum(rule().cast("long")).alias(name) for name, rule in rules.items()]
    hosts = measured.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host")).agg(F.count("*").alias("n"), *fails).checkpoint()

    # Method of moments: what hosts differ by beyond the noise of their own counts is the prior's spread.
    rates = {name: F.col(name) / F.col("n") for name in rules}
    means = {name: F.sum(name) / F.sum("n") for name in rules}
    mean = hosts.agg(*(m.alias(name) for name, m in means.items())).first()
    spread = hosts.agg(F.sum("n").alias("n"), F.count("*").alias("hosts"), *(
        F.sum(F.col("n") * (r - F.lit(mean[name])) ** 2).alias(name) for name, r in rates.items()
    )).first()
    shrunk = []
    for name in rules:
        m = mean[name] or 0.0
        noise = m * (1 - m)
        between = ((spread[name] or 0.0) - noise * (spread["hosts"] - 1)) / max(spread["n"] or 1, 1)
        strength = min(max(noise / between - 1, 1.0), 1e4) if between > 0 else 1e4
        shrunk.append((F.col(name) + m * strength) / (F.col("n") + strength))
    known = hosts.select("host", F.greatest(*shrunk[:-1]).alias("rate"), shrunk[-1].alias("bad"))
    return known.unionByName(hosts.sparkSession.createDataFrame([(0.0, mean["rejected"] or 0.0)], "rate double, bad double"), allowMissingColumns=True)


def judge(measured: DataFrame, hosts: DataFrame, host: str = "source") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured rows; ``hosts`` are from :func:`host_rates`.

    Rejected are rows that fail one of ``REJECTING_RULES``, are of a host with a rate over
    ``MAX_HOST_RATE``, or have ``SIGNS`` that make them more likely bad than not at
    their host's rate. Hosts that are missing in ``hosts`` count as good.
    """
    known = small_or_shuffled(hosts.select(F.col("host").alias("_host"), F.col("rate").alias("_rate"), F.col("bad").alias("_bad")))
    rows = measured.withColumn("base_failed", fails_any(BASE_RULES)).join(known, F.col(host).eqNullSafe(F.col("_host")), "left")
    odds = F.coalesce(F.col("_bad") / (1 - F.col("_bad")), F.lit(0.0))
    signs = F.lit(False)
    for sign, times in SIGNS.values():
        odds, signs = odds * F.when(sign(), times).otherwise(1.0), signs | sign()
    rejected = fails_any(REJECTING_RULES) | F.coalesce(F.col("_rate") > MAX_HOST_RATE, F.lit(False)) | (signs & (odds > 1))
    return rows.withColumn("kept", ~rejected).drop("_host", "_rate", "_bad")
