"""The stages of the corpus pipeline on odd rows, and verdicts that depend on the host."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from revertscope.llm.near_copies import near_copy_groups

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_number int, _bad string"
GOOD = " ".join(f"word{i}" for i in range(60))


def documents(spark, rows):
    """Documents with columns of clashing names besides the usual ones."""
    return spark.createDataFrame([(i, text, lang, source, len(text or ""), 5, "x") for i, text, lang, source in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Null and empty texts, nulls in all columns, repeated rows, a shared id and a long text."""
    long = " ".join(f"w{i}" for i in range(30_000))
    rows = [(None, None, None, None), (1, "", "en", "a"), (2, GOOD, "en", "a"), (2, GOOD, "en", "a"), (2, long, None, None), (3, GOOD + " end", "en", "b")]
    return documents(spark, rows)


def test_hosts_tip_the_scales_for_borderline_texts(spark):
    borderline = GOOD + " ##" * 14
    rows = [(i, GOOD, "en", "good.example") for i in range(200)] + [(i, GOOD if i % 2 else "few", "en", "bad.example") for i in range(200)]
    rows += [(1000, borderline, "en", "good.example"), (1001, borderline, "en", "bad.example"), (1002, borderline, "en", None), (1003, GOOD, "en", "bad.example")]
    kept = {r.doc_id for r in corpus_pipeline.keep_good_quality(spark, documents(spark, rows), "").where("doc_id >= 1000").collect()}
    assert kept == {1000, 1003}


def test_quality_stage_on_odd_rows(spark, odd):
    kept = corpus_pipeline.keep_good_quality(spark, odd, "")
    assert kept.schema == odd.schema
    assert sorted(r.doc_id for r in kept.collect()) == [2, 2, 2, 3]
    assert corpus_pipeline.keep_good_quality(spark, odd.limit(0), "").count() == 0


def test_without_labels_all_languages_stay(spark, odd):
    unlabelled = odd.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, unlabelled, "").count() == odd.count()
    assert corpus_pipeline.keep_known_languages(spark, odd.limit(0), "").count() == 0
    kept = corpus_pipeline.keep_known_languages(spark, odd, "")
    assert kept.schema == odd.schema and kept.where("text is null or text = ''").count() == 0


def test_one_row_of_each_group_stays(spark, odd):
    kept = corpus_pipeline.keep_one_of_near_copies(spark, odd, "")
    assert kept.schema == odd.schema
    assert sorted((r.doc_id or 0, len(r.text or "") > 1000) for r in kept.collect())[:2] == [(0, False), (1, False)]
    assert kept.where(F.col("text").startswith(GOOD)).count() == 1 and kept.where("length(text) > 1000").count() == 1
    assert corpus_pipeline.keep_one_of_near_copies(spark, odd.limit(0), "").count() == 0


def test_masking_and_packing_stages_on_odd_rows(spark, odd):
    masked = corpus_pipeline.mask_personal_data(spark, odd.union(documents(spark, [(9, "write to a@b.org", "en", "a")])), "")
    assert masked.columns == odd.columns and masked.where("doc_id = 9").first().text == "write to [email]"
    assert corpus_pipeline.mask_personal_data(spark, odd.limit(0), "").count() == 0
    pieces = corpus_pipeline.pack_sequences(spark, odd, "")
    assert pieces.where("start = 0").count() == odd.count()
    assert corpus_pipeline.pack_sequences(spark, odd.limit(0), "").count() == 0


def test_a_passage_shared_by_hundreds_of_different_texts(spark):
    """Texts around one passage, some near copies of each other, against a comparison of all pairs."""
    passage = [f"p{i}" for i in range(30)]
    rows = []
    for i in range(300):
        own = [f"u{i // 3}x{k}" for k in range(12)] + ([f"v{i}"] if i % 3 == 2 else [])
        rows.append((i, " ".join(passage + own)))
    found = {r.doc_id: r.component_id for r in near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string"), words=4, percent=80).collect()}
    sets = [{tuple(w[k : k + 4]) for k in range(len(w) - 3)} for w in (t.split() for _, t in rows)]
    first = list(range(300))
    for i in range(300):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((first[i], first[j]))
                first = [low if f == high else f for f in first]
    assert found == dict(enumerate(first)) and len(set(first)) == 100
