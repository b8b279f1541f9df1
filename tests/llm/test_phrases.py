import os
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from revertscope.llm import phrases
from revertscope.llm.frames import saved
from revertscope.llm.phrases import mine_phrases, top_phrases

CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_hand(rows, least, top):
    """The same phrases, counted one by one."""
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(CAPITALS)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(found[i : i + k]) for i in range(len(found) - k + 1))
    result = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        ranked = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and inside(p, q) for q, b in frequent.items()):
                continue
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("words_per_chunk", [1, 1_000_000])
def test_phrases_equal_a_plain_count(spark, monkeypatch, words_per_chunk):
    monkeypatch.setattr(phrases, "WORDS_PER_CHUNK", words_per_chunk)
    # Made-up lines: repeats that overlap, phrases inside phrases, ties, odd blanks and capitals.
    rows = [
        ("en", "The old mill pond. the OLD mill pond; a a a a\tA a"),
        ("en", "the old mill\npond the old mill"),
        ("de", "Über den Berg, über den Berg. Über dem Berg"),
        (None, "the old mill the old mill"),
        ("en", None),
        ("en", ""),
        ("fr", " .,;:!?\r\n "),
        ("en", "x\x00y \x1cz x\x00y \x1cz x\x00y \x1cz"),
    ] * 2
    docs = spark.createDataFrame([(*r, 7) for r in rows], "lang string, text string, number int").repartition(3)
    got = top_phrases(mine_phrases(docs, least=2), top=5)
    assert sorted(map(tuple, got.collect())) == by_hand(rows, least=2, top=5)


def test_phrases_of_long_texts_and_empty_tables(spark):
    text = "round and round " * 50_000
    found = {r.phrase: r.a for r in mine_phrases(spark.createDataFrame([("en", text)], "lang string, text string")).collect()}
    assert found == {"round and round round": 49_999, "and round round and": 49_999, "round round and round": 49_999}
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_each_chunk_learns_its_frequent_pairs_where_they_are_counted(spark):
    """A chunk's pairs are dealt to several parts; what is frequent comes back with the number it has everywhere."""
    chunks = {1: [(5, 6, 1), (5, 8, 1), (7, 5, 2)], 2: [(5, 7, 1), (5, 8, 1), (7, 5, 1)], 3: [(6, 6, 1)]}
    rows, pair_at = [], {}
    for chunk, pairs in chunks.items():
        places, groups = phrases._dealt_pairs(*np.array(pairs).T, parts=3)
        pair_at |= {(chunk, place): pair[:2] for place, pair in zip(places.tolist(), pairs, strict=True)}
        rows.append((chunk, [tuple(g.values()) for g in groups.to_pylist()[0]]))
    relation = spark.createDataFrame(rows, "chunk long, groups array<struct<part: long, first: long, size: long, block: binary>>")
    found = phrases._frequent_pairs(relation, 2, in_chunks=True).toArrow().to_pylist()
    pairs = {r["number"]: (r["head"], r["tail"], r["a"]) for r in found if r["block"] is None}
    assert sorted(pairs.values()) == [(5, 8, 2), (7, 5, 3)]
    told = []
    for r in (r for r in found if r["block"] is not None):
        codes, numbers = phrases._opened(pa.array([r["size"]]), pa.array([r["block"]]), 2).tolist()
        told += [(r["chunk"], pair_at[r["chunk"], code], pairs[number][:2]) for code, number in zip(codes, numbers, strict=True)]
    assert sorted(told) == [(c, pair, pair) for c in (1, 2) for pair in ((5, 8), (7, 5))]


def test_mining_keeps_no_relation(spark, tmp_path):
    texts = spark.createDataFrame([("en", "salt and pepper. salt and pepper and salt")] * 40, "lang string, text string")
    kept = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    try:
        found = mine_phrases(texts, least=30).count()
    finally:
        spark.sparkContext.setCheckpointDir(kept)
    assert found > 0
    tables = [spark.read.parquet(str(x.parent)).columns for x in tmp_path.rglob("_SUCCESS")]
    assert tables and not any("codes" in x for x in tables)


def test_stored_tables_leave_no_shuffle_files(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {x for x in files.mkString("\n").split("\n") if "shuffle_" in x}

    before = shuffled()
    assert saved(spark.range(1_000_000).repartition(3, "id")).count() == 1_000_000
    for _ in range(100):
        left = {x for x in shuffled() - before if x.endswith(".data")}
        # The count above has shuffle files of its own, of one small row for each task.
        if all(os.path.getsize(x) < 10_000 for x in left if os.path.exists(x)):
            return
        time.sleep(0.1)
    raise AssertionError(left)
