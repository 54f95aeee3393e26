"""Spelling variants: words that differ by one letter, grouped under the commonest.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Near words are found by PartEnum signatures.  A word is taken as the
set of its letters, each with its number of occurrence, so ``hall`` is h1, a1,
l1 and l2.  An inserted or deleted letter then changes one element of the set
and a replaced letter two.  The elements are dealt to ``PARTS`` parts, and a
signature covers all parts but a few:

* words of equal length share a signature that leaves out two parts, since at
  most two elements differ;
* words whose lengths differ by one share a signature that leaves out one part.

Words that share a signature are compared letter by letter.  Anagrams and other
false matches fall out there; no near pair is missed.

Defined results: null texts have no words; a word with no near word of at least
``factor`` times its count has no form and is its own root; an empty table gives
an empty result.
"""

from __future__ import annotations

import string
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areatrends.llm.frames import staged

LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
PARTS = 7


def word_counts(docs: DataFrame, text: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n`` of the runs of letters in all texts, lower-cased (A-Z only)."""
    lower = F.translate(docs[text], string.ascii_uppercase, string.ascii_lowercase)
    words = docs.select(F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))
    counts = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= min_count)


def _signatures(word: str) -> list[tuple[int, int]]:
    """The signatures of a word, each with the number of parts that it leaves out."""
    sums = [0] * PARTS
    seen: dict[str, int] = {}
    for letter in word:
        seen[letter] = seen.get(letter, 0) + 1
        element = zlib.crc32(f"{letter}{seen[letter]}".encode())
        # Spread to 62 bits: the elements of a set are told by the sum of their values.
        sums[element % PARTS] += element * 0x9E3779B97F4A7C15 % (1 << 62)
    whole = sum(sums)
    found = []
    for i in range(PARTS):
        found.append((1, whole - sums[i] + i))
        found.extend((2, whole - sums[i] - sums[j] + i * PARTS + j) for j in range(i))
    return [(left_out, value % (1 << 62)) for left_out, value in found]


SIGNATURES = "array<struct<left_out: int, value: long>>"


def _signature_column(word: Column) -> Column:
    kind = pa.list_(pa.struct([("left_out", pa.int32()), ("value", pa.int64())]))

    @F.arrow_udf(SIGNATURES)
    def signatures(words: pa.Array) -> pa.Array:
        found = ([{"left_out": n, "value": v} for n, v in _signatures(w)] for w in words.to_pylist())
        return pa.array(found, kind)

    return signatures(word)


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of distinct ``word`` values that one changed letter turns into each other, once.

    ``a`` is the longer word, or the smaller of two equally long ones.
    """
    signed = staged(
        words.select("word", F.length("word").alias("length"), F.inline(_signature_column(F.col("word")))),
        "word-signatures",
    )
    longer = signed.select(F.col("word").alias("a"), "length", "left_out", "value")
    # A word meets equally long ones by signatures that leave out two parts, and longer ones by the others.
    meets = F.col("length") + F.when(F.col("left_out") == 1, 1).otherwise(0)
    shorter = signed.select(F.col("word").alias("b"), meets.alias("length"), "left_out", "value")
    met = longer.join(shorter, ["value", "length", "left_out"])
    near = met.where((F.col("left_out") == 1) | (F.col("a") < F.col("b")))
    return near.where(F.levenshtein("a", "b", 1) == 1).select("a", "b").distinct()


def spelling_variants(counts: DataFrame, factor: int = 2) -> DataFrame:
    """The form that each word most likely stands for.

    ``counts`` has distinct ``word`` values with their number ``n``.  Returns
    ``word``, ``form`` (the commonest near word, if at least ``factor`` times as
    common; the smallest of equals), ``root`` (the last of the form's forms),
    ``n``, ``n_near`` (number of near words) and ``form_n``.
    """
    counts = staged(counts.select("word", "n"), "words")
    pairs = staged(near_words(counts), "near-words")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    rated = both.join(counts.select(F.col("word").alias("b"), "n"), "b")
    best = rated.groupBy(F.col("a").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), F.col("b").alias("form"))).alias("best")
    )
    joined = counts.join(staged(best, "commonest-near-words"), "word", "left")
    wins = -F.col("best.less") >= factor * F.col("n")
    found = staged(
        joined.select(
            "word",
            F.when(wins, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(wins, -F.col("best.less")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(links: DataFrame) -> DataFrame:
    """``links`` with every ``root`` followed to its end; each turn doubles the steps taken."""
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = staged(links.join(onward, "root", "left").select("word", "root", "next"), "word-roots")
        links = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            return links
