"""Spelling variants against a comparison of all words with each other."""

import random
from collections import Counter

import pytest

from tessera.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words, letters, times, ratio):
    n = {w: k for w, k in Counter(words).items() if len(w) >= letters and k >= times}
    out, form = {}, {}
    for word in n:
        close = [w for w in n if near(word, w)]
        best = min(close, key=lambda w: (-n[w], w)) if close else None
        form[word] = best if best and n[best] >= ratio * n[word] else None
        out[word] = [n[word], len(close), form[word], n.get(form[word])]
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        out[word].append(root)
    return out


@pytest.mark.parametrize("alphabet,sizes,block", [("ab", (4, 8), 50_000), ("aaabé𝒳", (4, 20), 50_000), ("ab", (5, 9), 15)])
def test_equals_comparison_of_all_words(spark, monkeypatch, alphabet, sizes, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    rng = random.Random(5)
    words = ["".join(rng.choices(alphabet, k=rng.randint(*sizes))) for _ in range(250)]
    words = [w for w in words for _ in range(rng.choice([1, 1, 2, 4, 9, 20, 60]))]
    rows = spark.createDataFrame([(w, 0) for w in [*words, None, "", "ab"]], "word string, n int")
    found = spelling.spelling_variants(rows, letters=4, times=2, ratio=3).collect()
    assert {r.word: [r.n, r.n_near, r.form, r.form_n, r.root] for r in found} == expected(words, 4, 2, 3)
    assert len({r.word for r in found}) == len(found)


def test_long_runs_of_one_letter(spark):
    rows = spark.createDataFrame([("a" * n,) for n in (3000, 3001, 3003)] * 2, "word string")
    found = {len(r.word): r.n_near for r in spelling.spelling_variants(rows).collect()}
    assert found == {3000: 1, 3001: 1, 3003: 0}


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "12 -- 3", "x")], "doc_id long, text string, word string")
    assert spelling.spelling_variants(spelling.words_of(docs)).count() == 0


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Don't ÉTÉ-Été2x", 1)], "doc_id long, text string, word int")
    assert [r.word for r in spelling.words_of(docs).collect()] == ["don", "t", "ÉtÉ", "Été", "x"]
