"""Corpus operators against brute force, exact round trips and held-out rows, on small made-up texts."""

import base64
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revertscope.llm import (
    byte_bpe, byte_ppm, fingerprints, language_id, near_copies, packing, personal_data, quality_model, quality_rules, revisits,
)

# Made-up words, so that texts look like prose to the operators.
WORDS = {"en": "the and of thing ringed shore with other".split(), "es": "los que ciónes ñada estar muños para dóndo".split()}


def texts(n, lang="en", size=60, seed=1):
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS[lang], k=size)) + f" {lang}{i}." for i in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    """Null and empty texts, a very long one, repeated rows and a column named like a result."""
    long = " ".join(f"w{i}" for i in range(30_000))
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, long), (6, "same words here again now"), (7, "same words here again now"), (7, "same words here again now")]
    return spark.createDataFrame([(i, t, "s", 0.5, 9) for i, t in rows], "doc_id long, text string, source string, score double, n_words int")


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_bpe_tree_equals_whole_text_encoding():
    codec = byte_bpe.ByteBPE(byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")), leaf_chars=8)
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices("ab 'srtdlvme   \n\t1,.é漢🙂", k=rng.randint(0, 90)))
        ids = codec.encode(text)
        assert ids == codec.encode_leaf(text) and codec.decode(ids) == text.encode()


def test_encode_and_decode_frames(spark, odd):
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    back = byte_bpe.decode_ids(byte_bpe.encode_texts(odd, ranks), ranks).collect()
    wanted = sorted((r.doc_id, (r.text or "").encode()) for r in odd.collect())
    assert sorted((r.doc_id, bytes(r.content)) for r in back) == wanted


def test_packing_loses_and_doubles_no_id(spark, odd):
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    docs = odd.dropDuplicates(["doc_id"]).union(spark.createDataFrame([(10, "Don't stop, “élan” <|endoftext|> X!", "s", 0.0, 1)], odd.schema))
    pieces = packing.pack_documents(docs.coalesce(1), content, tiers=(64, 256)).collect()
    tokenizer = Tokenizer.from_str(content)
    for doc in docs.collect():
        own = sorted((p for p in pieces if p.doc_id == doc.doc_id), key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist()
        assert ids == [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 1]
        assert [p.start for p in own] == list(np.cumsum([0, *(p.length for p in own)])[:-1])
    sizes = {}
    for p in pieces:
        sizes.setdefault((p.sequence_id, p.context_size), []).append((p.offset, p.length))
    assert sum(sum(n for _, n in own) < size for (_, size), own in sizes.items()) <= 1


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(5)
    made = []
    for base in range(12):
        words = [f"{rng.choice('abcdefgh')}{rng.randint(0, 99)}" for _ in range(rng.choice([3, 8, 40, 200]))]
        for _ in range(8):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = f"x{rng.randint(0, 9)}"
            made.append(" ".join(copy))
    made += ["", None, " \n"]
    found = near_copies.near_copy_groups(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string"), words=4, percent=80)
    sets = []
    for t in made:
        w = (t or "").split()
        sets.append({tuple(w[i : i + 4]) for i in range(max(len(w) - 3, 1))} if w else set())
    parent = list(range(len(made)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == {i: (len(s), root(i)) for i, s in enumerate(sets)}


def test_near_copies_under_a_repeated_id(spark):
    """Two texts share an id; each is compared by its own words."""
    first, second = (" ".join(f"{w}{i}" for i in range(300)) for w in "ab")
    rows = [(1, first), (1, second), (2, first + " more"), (3, second + " more"), (4, "of its own " + second[:900])]
    found = near_copies.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.component_id) for r in found.collect()) == [(1, 1), (1, 1), (2, 1), (3, 1), (4, 4)]


def test_language_of_held_out_texts(spark):
    rows = [(i, t, lang) for lang in WORDS for i, t in enumerate(texts(40, lang))]
    model = language_id.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    held = [(i, t, lang) for lang in WORDS for i, t in enumerate(texts(20, lang, seed=9))] + [(99, None, "und"), (98, "12 ## 3", "und")]
    found = language_id.identify_language(spark.createDataFrame(held, "doc_id long, text string, lang string"), model)
    assert found.where("lang_pred <> lang").count() == 0
    assert found.where("lang_rejected").count() == 2


def test_byte_model_is_a_distribution(spark, odd):
    docs = spark.createDataFrame(list(enumerate(" ".join(texts(30)).split())), "doc_id long, text string")
    counts, grams = byte_ppm.count_tokens(docs).checkpoint(), byte_ppm.count_grams(docs, order=3).checkpoint()
    known = byte_ppm.score_texts(docs.dropDuplicates(["text"]), counts, grams, order=3).collect()
    assert 0.5 < sum(10**r.score for r in known) <= 1.0001
    contexts = [int.from_bytes(x) for x in (b"\n\n\n", b"the", b"e o", b"xth", b"qqq")]
    following = spark.createDataFrame([(c << 8 | b,) for c in contexts for b in range(256)], "gram long")
    total = byte_ppm.score_grams(following, grams, order=3).groupBy(F.shiftright("gram", 8)).agg(F.sum(F.pow(F.lit(10.0), "score"))).collect()
    assert len(total) == 5 and all(abs(r[1] - 1) < 1e-6 for r in total)
    scored = byte_ppm.score_texts(odd, counts, grams, frequent=3, order=3).collect()
    assert len(scored) == odd.count() and all(r.score < 0 for r in scored)
    assert {r.n_tokens for r in scored if r.doc_id in (1, 2, 3)} == {1}
    assert byte_ppm.score_texts(odd.limit(0), counts, grams, order=3).count() == 0


def test_byte_model_reads_words_in_their_order(spark):
    docs = spark.createDataFrame([(i, "one day the old ship left") for i in range(20)], "doc_id long, text string")
    counts, grams = byte_ppm.count_tokens(docs).checkpoint(), byte_ppm.count_grams(docs).checkpoint()
    asked = spark.createDataFrame([(1, "one day the old ship left"), (2, "left old one ship the day")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in byte_ppm.score_texts(asked, counts, grams).collect()}
    assert score[1] > score[2] + 3


def test_common_grams_are_added_up_for_each_text():
    """As many texts as are read at once, with the highest and lowest grams, some of them unknown and some texts empty."""
    rng = np.random.default_rng(3)
    grams = np.concatenate([[0, 2**56 - 1], rng.integers(0, 2**56, 40)])
    known = np.sort(grams[:30])
    common = byte_ppm.CommonGrams(known, -np.arange(1.0, 31.0))
    own = [rng.choice(grams, n) for n in rng.integers(0, 9, 256)]
    scores, others, sizes = common.of_texts(np.concatenate(own), np.array([len(x) for x in own]))
    score = dict(zip(known.tolist(), common.scores, strict=True))
    assert np.allclose(scores, [sum(score.get(g, 0) for g in x.tolist()) for x in own])
    rest = np.split(others, np.cumsum(sizes)[:-1])
    assert [sorted(x.tolist()) for x in rest] == [sorted(g for g in x.tolist() if g not in score) for x in own]


def test_byte_model_keeps_rare_grams_of_large_inputs(spark):
    rng = random.Random(4)
    docs = [" ".join("".join(rng.choices("abcdefghijkl0123456789", k=8)) for _ in range(1000)) for _ in range(160)] + ["zorn quux"]
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    counts, grams = byte_ppm.count_tokens(df).checkpoint(), byte_ppm.count_grams(df).checkpoint()
    assert grams.count() > 1_000_000
    asked = df.where("doc_id > 155")
    joined, broadcast = ({r.doc_id: r.score for r in byte_ppm.score_texts(asked, counts, grams, frequent_grams=n).collect()} for n in (0, 2_000_000))
    assert joined == pytest.approx(broadcast)
    # After its first letter, each byte of the last text has one follower, seen once: even chances with the escape.
    assert joined[160] == pytest.approx(np.log10(1 / (161 + 23)) + 10 * np.log10(0.5), abs=0.01)


def test_quality_learns_from_the_size_of_numbers(spark):
    """The texts are alike; only the number tells good from bad, and the numbers scored were never seen."""
    rows = [("same text", 20 + 2 * i, 0) for i in range(150)] + [("same text", 5000 + 2 * i, 1) for i in range(150)]
    model = quality_model.fit_quality_model(spark.createDataFrame(rows, "text string, n long, quality int"), metadata=["n"])
    unseen = spark.createDataFrame([(n, "same text", n) for n in (101, 201, 5101, 5201)], "doc_id long, text string, n long")
    score = {r.doc_id: r.score for r in quality_model.score_quality(unseen, model, metadata=["n"]).collect()}
    assert max(score[101], score[201]) < 0.3 < 0.7 < min(score[5101], score[5201])


def test_quality_of_held_out_texts(spark, odd):
    bad = [t.upper().replace(" ", "!! ") for t in texts(60)]
    rows = [(i, t, 1) for i, t in enumerate(texts(60))] + [(100 + i, t, 0) for i, t in enumerate(bad)]
    model = quality_model.fit_quality_model(spark.createDataFrame(rows, "doc_id long, text string, quality int"))
    held = spark.createDataFrame([(1, texts(1, seed=8)[0]), (0, texts(1, seed=8)[0].upper().replace(" ", "!! "))], "doc_id long, text string")
    score = {r.doc_id: r.score for r in quality_model.score_quality(held, model).collect()}
    assert score[1] > 0.7 > 0.3 > score[0]
    assert all(0 <= r.score <= 1 for r in quality_model.score_quality(odd, model).collect())


def test_hosts_with_many_failures_are_rejected(spark, odd):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, good if i % 10 == 0 else "short", "bad.example") for i in range(200)] + [(1000 + i, good, f"h{i % 9}") for i in range(400)]
    rows += [(5000, "short", "tiny.example"), (5001, good, None)]
    measured = quality_rules.measure(spark.createDataFrame(rows, "doc_id long, text string, source string")).checkpoint()
    hosts = quality_rules.rejected_hosts(measured)
    assert [r.host for r in hosts.collect()] == ["bad.example"]
    judged = quality_rules.judge(measured, hosts)
    assert judged.where("kept").count() == 401
    assert quality_rules.measure(odd).count() == odd.count()


def test_texts_full_of_symbols_are_rejected_on_any_host(spark):
    good = " ".join(f"word{i}" for i in range(60))
    lines = "\n".join([good, "again", "again", "again"])
    rows = [(i, good, "fine.example") for i in range(50)] + [(100, good + " #|$%" * 20, "fine.example"), (101, good + " #|$%" * 20, None), (102, lines, "fine.example")]
    measured = quality_rules.measure(spark.createDataFrame(rows, "doc_id long, text string, source string")).checkpoint()
    judged = quality_rules.judge(measured, quality_rules.rejected_hosts(measured))
    assert sorted(r.doc_id for r in judged.where("not kept").collect()) == [100, 101]
    assert judged.where("base_failed").count() == 0


def test_personal_data_spans_and_masks(spark, odd):
    # Made-up contacts and well-known test numbers.
    text = "é mail a.b@c.org,d@e.f.g card 4111 1111 1111 1111 or 4111111111111112 ip 10.0.0.256 10.0.0.25 tel +44 20 7946 0958 IBAN GB82 WEST 1234 5698 7654 32"
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = personal_data.find_personal_data(df).first().personal_data
    assert [(s.kind, text[s.start : s.end]) for s in spans] == [
        ("email", "a.b@c.org"), ("email", "d@e.f.g"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.25"),
        ("phone", "+44 20 7946 0958"), ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    masked = personal_data.mask_personal_data(df).first().text
    assert masked.startswith("é mail [email],[email] card [card] or 4111111111111112 ip 10.0.0.256 [ip] tel [phone] IBAN [iban]")
    assert sorted(map(str, personal_data.mask_personal_data(odd).collect())) == sorted(map(str, odd.collect()))


def test_iban_ends_where_its_country_says(spark):
    # Published example numbers in made-up sentences; the last two have a wrong digit and a wrong length.
    codes = ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NO93 8601 1117 947", "FR14 2004 1010 0505 0001 3M02 606", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"]
    texts = [f"{code}{after}" for code in codes for after in (" BIC: X", " 12 000", " A", "", ".")]
    rows = [(i, f"to {t}") for i, t in enumerate(texts)] + [(100, "DE88 3704 0044 0532 0130 00 BIC"), (101, "DE89 3704 0044 0532 0130 001")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [r.text[s.start : s.end] for s in r.personal_data if s.kind == "iban"] for r in personal_data.find_personal_data(df).collect()}
    assert found == {i: [codes[i // 5]] for i in range(len(texts))} | {100: [], 101: []}
    assert personal_data.mask_personal_data(df.where("doc_id = 0")).first().text == "to [iban] BIC: X"


def test_fingerprints_estimate_likeness(spark):
    a = [f"w{i}" for i in range(400)]
    b = a[:300] + [f"v{i}" for i in range(100)]
    df = spark.createDataFrame([(" ".join(a), " ".join(b)), (" ".join(a), " ".join(a)), (None, ""), ("one two", "one")], "a string, b string")
    near = [r[0] for r in df.select(fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b")))).collect()]
    assert abs(near[0] - 296 / 496) < 0.12 and near[1] == near[2] == 1.0 and near[3] < 0.5


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [
        (1, "http://A.example:80/x#top", 1, "response", "ETag: \"1\"\r\nContent-Length: 9\r\nServer: old"),
        (2, "https://a.example/x", 90_000, "response", "ETag: \"2\"\r\nContent-Length: 8"),
        (3, "http://a.example/x", 5, "revisit", "ETag: W/\"1\"\r\nContent-Length: 0\r\nServer: new"),
        (4, "http://a.example/x", 200_000, "revisit", "ETag: \"1\""),
        (5, "http://a.example/x", 1, "revisit", None),
        (6, None, 5, "revisit", None),
        (7, "http://a.example/x", 300_000, "revisit", ""),
    ]
    df = spark.createDataFrame(rows, "record_id long, url string, s long, kind string, headers string").withColumn("captured_at", F.timestamp_seconds("s"))
    found = {r.record_id: r for r in revisits.resolve_revisits(df).collect()}
    assert {i: (r.outcome, r.response_id) for i, r in found.items()} == {
        3: ("resolved", 1), 4: ("mismatch", None), 5: ("unresolved", None), 6: ("unresolved", None), 7: ("resolved", 2),
    }
    assert {h.name: h["value"] for h in found[3].headers} == {"etag": 'W/"1"', "content-length": "9", "server": "new"}


def test_rank_file_lines_are_base64(tmp_path):
    path = tmp_path / "ranks"
    path.write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate([b"a", b"b", b"ab"])))
    assert byte_bpe.read_ranks(str(path)) == {b"a": 0, b"b": 1, b"ab": 2}
