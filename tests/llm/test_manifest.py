from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from revertscope.llm.manifest import fold, leaf_digest, path_digest, prove_rows


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves, arity):
    """The last node, and each leaf's siblings on all levels."""
    paths, nodes, below = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(a, min(a + arity, len(nodes))) for a in range(0, len(nodes), arity)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    paths[leaf].append(("".join(nodes[run[0] : i]), "".join(nodes[i + 1 : run[-1] + 1])))
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        nodes = [digest(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize(
    ("sizes", "arity"),
    [({"b": 40, "a": 1, None: 5, "é": 3}, 3), ({"a": 17}, 16), ({f"s{i:02}": 1 for i in range(20)}, 4)],
)
def test_proofs_equal_a_plain_tree(spark, sizes, arity):
    rows = [(source, i, f"{source} {i}") for source, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "source string, doc_id long, path string").repartition(4)
    proven = prove_rows(table.withColumn("leaf", leaf_digest(F.col("path"))), arity=arity)
    got = {
        (r.source, r.doc_id): r
        for r in proven.select(
            "columns.*", F.col("path").alias("siblings"), "subroot", "root", fold(F.col("leaf"), F.col("path")).alias("folded"), path_digest(F.col("path")).alias("proof")
        ).collect()
    }
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([digest(f"{len(x.encode())}:{x}") for x in (f"{s} {i}" for i in range(sizes[s]))], arity) for s in order}
    root, above = plain_tree([trees[s][0] for s in order], arity)
    assert len(got) == len(rows)
    for source, up in zip(order, above, strict=True):
        for i, path in enumerate(trees[source][1]):
            row = got[source, i]
            assert [tuple(x) for x in row.siblings] == path + up
            assert (row.subroot, row.root, row.folded) == (trees[source][0], root, root)
            assert row.proof == digest(*(b + a for b, a in path + up))


def test_odd_rows_of_a_manifest(spark):
    """Nulls are told from texts, repeated rows are leaves of their own, and an empty table has no proofs."""
    schema = "doc_id long, source string, text string"
    rows = [(1, "a", None), (1, "a", None), (None, "a", "-"), (2, None, ""), (3, "a", "x" * 1_000_000)]
    table = spark.createDataFrame(rows, schema).withColumn("leaf", leaf_digest(F.col("text")))
    proven = prove_rows(table).select("columns.text", "leaf", fold(F.col("leaf"), F.col("path")).alias("folded"), "root").collect()
    assert len(proven) == 5 and all(r.folded == r.root for r in proven)
    assert {r.text and r.text[:2]: r.leaf for r in proven} == {None: digest("-"), "-": digest("1:-"), "": digest("0:"), "xx": digest("1000000:" + "x" * 1_000_000)}
    assert prove_rows(spark.createDataFrame([], schema).withColumn("leaf", F.lit("x"))).count() == 0
