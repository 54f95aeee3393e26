"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import random

from areatrends.llm import variants


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(counts: dict[str, int]) -> dict[str, tuple]:
    found = {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form = best if best is not None and counts[best] >= 2 * n else None
        found[word] = (form, n, len(others), counts[form] if form else None)
    rows = {}
    for word, (form, n, n_near, form_n) in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        rows[word] = (form, root, n, n_near, form_n)
    return rows


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("abcé") for _ in range(rng.randint(1, 7))) for _ in range(700)}
    words |= {"aaaaa", "aaaaaa", "aaaaaaa", "listen", "silent", "ÿÀàß", "ÿàß"}
    counts = {w: rng.choice([1, 2, 3, 5, 8, 20, 60, 200, 900]) for w in words}
    rows = variants.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(rows) == len(counts)
    assert {r.word: tuple(r)[1:] for r in rows} == plain(counts)


def test_chain_of_forms_ends_at_the_commonest(spark):
    chain = ["abcdefgh"[:i] for i in range(1, 9)]
    counts = [(w, 3 * 2**i) for i, w in enumerate(chain)]
    rows = variants.spelling_variants(spark.createDataFrame(counts, "word string, n long")).collect()
    assert {r.root for r in rows} == {"abcdefgh"}


def test_word_counts_of_odd_texts(spark):
    texts = ["Hello hello HELLO", None, "", "hello1hello’hello", "Élan élan Élan ÉLAN", "tiny tiny tiny", "ß" * 300_000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    got = {r.word: r.n for r in variants.word_counts(docs, min_length=4).collect()}
    assert got == {"hello": 6, "tiny": 3, "Élan": 3}
    assert variants.spelling_variants(variants.word_counts(docs.limit(0))).count() == 0
