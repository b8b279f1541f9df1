import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from revertscope.llm import packing
from revertscope.llm.best_fit import Lengths, fix_dominant, pack_whole_documents, plan_sequences


def fewest(items, capacity):
    """The least number of sequences, by trying every way."""
    items, best = sorted(items, reverse=True), len(items)

    def place(i, fills):
        nonlocal best
        if len(fills) >= best:
            return
        if i == len(items):
            best = len(fills)
            return
        for fill in {f for f in fills if f + items[i] <= capacity}:
            rest = list(fills)
            rest.remove(fill)
            place(i + 1, [*rest, fill + items[i]])
        place(i + 1, [*fills, items[i]])

    place(0, [])
    return best


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=8), st.integers(30, 50))
def test_dominance_costs_no_sequence(items, capacity):
    lengths = Lengths(Counter(items))
    fixed = fix_dominant(lengths, capacity)
    rest = list(Counter(lengths.counts).elements())
    assert sum(times for _, times in fixed) + fewest(rest, capacity) == fewest(items, capacity)


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 100), st.integers(1, 10**12), max_size=30))
def test_plans_hold_every_document_once(counts):
    packed = Counter()
    for content, times in plan_sequences(counts, 100):
        assert sum(length * each for length, each in content) <= 100
        for length, each in content:
            packed[length] += each * times
    assert packed == counts


@pytest.fixture(scope="module")
def tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def test_packed_documents_hold_the_ids_of_their_texts(spark, tokenizer):
    """Null and empty texts, repeated rows, long texts and texts of equal length."""
    texts = [None, "", "same words", "same words", "a longer text, with more words in it", "word " * 300, *(f"text {i}" for i in range(40))]
    rows = [(i // 2, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(5)
    pieces = pack_whole_documents(docs, tokenizer, capacity=64).toPandas()
    encode = Tokenizer.from_str(tokenizer).encode
    want = Counter()
    for doc_id, text, _ in rows:
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want.update((doc_id, start // 64, start, ids[start : start + 64].tobytes()) for start in range(0, len(ids), 64))
    assert Counter(zip(pieces.doc_id, pieces.piece, pieces.start, map(bytes, pieces.ids), strict=True)) == want
    assert (pieces.length == pieces.ids.map(len) // 4).all()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *np.cumsum(sequence.length)[:-1]]
        assert sequence.length.sum() <= 64
    assert pieces.sequence_id.nunique() == -(-pieces.length.sum() // 64)


def test_packing_an_empty_table(spark, tokenizer):
    assert pack_whole_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer).count() == 0


def test_remembered_words_do_not_grow_with_the_texts_read_at_once(tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "WORDS_IN_MEMORY", 20)
    monkeypatch.setattr(packing, "CORES_IN_MEMORY", 20)
    texts = [" ".join(f"{mark}word{i}x{k}, Straße <|x|>" for k in range(4)) for i, mark in enumerate("abcéж" * 8)]
    encode, plain = packing.WordIds(tokenizer), Tokenizer.from_str(tokenizer)
    found = encode([t.encode() for t in texts], 1)
    assert [x.tolist() for x in found] == [[*plain.encode(t, add_special_tokens=False).ids, 1] for t in texts]
    assert len(encode.words) <= 20 + 6 and len(encode.cores) <= 20 + 7
