"""Personal data against plain regular expressions, on made-up texts."""

import random
import re

from revertscope.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def confirmed(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(x) <= 255 for x in match.split("."))
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return True


def expected(text):
    found = [
        (m.start(), place, kind, m.end())
        for place, (kind, pattern) in enumerate(PATTERNS.items())
        for m in re.finditer(pattern, text)
        if confirmed(kind, m.group())
    ]
    return sorted(found)


def masked(text, spans):
    out, at = [], 0
    for start, _, kind, end in spans:
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def check(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    both = personal_data.find_personal_data(personal_data.mask_personal_data(df).withColumnRenamed("text", "masked").join(df, "doc_id"))
    for row in both.collect():
        spans = [(s.start, s.place, s.kind, s.end) for s in row.personal_data]
        assert [s for s in spans if s[2] in PATTERNS] == expected(row.text)
        assert row.masked == masked(row.text, spans)


def test_equals_plain_patterns_on_random_texts(spark):
    rng = random.Random(5)
    parts = ["a", "é", "🙂", "@", ".", "-", " ", "+", "1", "25", "300", "a@b.c", "1.2.3.4", "4111 1111 1111 1111", "+44 20 7946 0958", "\n", "(", ")"]
    check(spark, ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(1500)])


def test_texts_with_very_many_matches(spark):
    text = " ".join(f"é{i}@b.cc 10.0.{i % 300}.7 x" for i in range(25_000))
    check(spark, [text, "", "a@b.c" * 700])


def test_empty_table_and_words_before_a_span(spark):
    df = spark.createDataFrame([(1, "ssn 123-45-6789, " + "x" * 40 + " 123-45-6789")], "doc_id long, text string")
    assert [(s.start, s.kind) for s in personal_data.find_personal_data(df).first().personal_data] == [(4, "ssn")]
    assert personal_data.find_personal_data(df.where("doc_id = 0")).collect() == []
    assert personal_data.mask_personal_data(df.where("doc_id = 0")).collect() == []
