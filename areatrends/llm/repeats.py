"""Removing passages that an earlier document already has.

A passage is a window of ``WINDOW`` words.  A word goes if a window over it
also stands in a document with a smaller id.  Repeats are found by seed and
extend:

1. *Seed.*  Of the shorter word runs in each window, the one with the least
   hash is the window's anchor.  Equal windows have equal anchors, and
   neighbouring windows mostly share theirs, so a document has about one anchor
   per 18 words.  Documents are joined on anchors; anchors that only one
   document has drop out here.
2. *Extend.*  From each anchor that is left, the match grows word by word to
   both sides, through all windows that the anchor stands for.  Each step is
   looked up by the hashes of anchor and window, with the smallest document id
   that has it, and not document against document; so an anchor shared by a
   third of all documents costs no more than its occurrences.
3. *Keep maximal repeats.*  Steps that follow each other merge into the longest
   repeated passages, and those are cut from the text.

A whole text that equals an earlier one needs no anchors: all its windows
repeat, so it is marked at once.

Defined results: null and short texts keep all words; a document without an id
is neither changed nor counted as earlier; rows that share an id aren't
earlier than each other; passages repeated inside one document stay.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areatrends.llm.frames import staged, unused_name

WINDOW = 50
# Words in an anchor: long enough to be rare, short enough for wide steps.
ANCHOR = 16

BASE = np.uint64(0x9E3779B97F4A7C15)


def _rolling(hashes: np.ndarray, words: int) -> np.ndarray:
    """Hash of every run of ``words`` words."""
    n = len(hashes) - words + 1
    out = np.zeros(n, np.uint64)
    for i in range(words):
        out *= BASE
        out += hashes[i : i + n]
    out ^= out >> np.uint64(31)
    return out * BASE


def _anchors(text: bytes | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, hashes of the anchor-length runs, and each window's anchor position."""
    words = (text or b"").split()
    if len(words) < WINDOW:
        none = np.zeros(0, np.uint64)
        return none, none, none.astype(np.int64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    runs = _rolling(hashes, ANCHOR)
    choice = np.lib.stride_tricks.sliding_window_view(runs, WINDOW - ANCHOR + 1)
    return hashes, runs, choice.argmin(axis=1) + np.arange(len(choice))


def anchors_of(texts: pa.Array) -> pa.Array:
    """The distinct anchors of a text with their word positions."""
    runs, places = [], []
    for text in texts.cast(pa.binary()):
        _, hashes, chosen = _anchors(text.as_py())
        at = np.unique(chosen)
        runs.append(hashes[at].view(np.int64))
        places.append(at.astype(np.int32))
    ends = np.cumsum([0, *map(len, places)]).astype(np.int32)
    rows = pa.StructArray.from_arrays(
        [pa.array(np.concatenate(runs)), pa.array(np.concatenate(places))], ["anchor", "at"]
    )
    return pa.ListArray.from_arrays(pa.array(ends), rows)


def windows_around(texts: pa.Array, seeds: pa.Array) -> pa.Array:
    """The windows that the anchors at the given positions stand for."""
    runs, windows, places = [], [], []
    for text, seed in zip(texts.cast(pa.binary()), seeds):
        words, hashes, chosen = _anchors(text.as_py())
        at = np.flatnonzero(np.isin(chosen, np.array(seed.as_py(), np.int64)))
        if len(at):
            runs.append(hashes[chosen[at]].view(np.int64))
            windows.append(_rolling(words, WINDOW)[at].view(np.int64))
        places.append(at.astype(np.int32))
    ends = np.cumsum([0, *map(len, places)]).astype(np.int32)
    columns = [np.concatenate([np.zeros(0, np.int64), *c]) for c in (runs, windows)]
    rows = pa.StructArray.from_arrays(
        [*map(pa.array, columns), pa.array(np.concatenate(places))], ["anchor", "window", "at"]
    )
    return pa.ListArray.from_arrays(pa.array(ends), rows)


def cut_windows(texts: pa.Array, starts: pa.Array, whole: pa.Array) -> pa.Array:
    """Words left after the windows at ``starts`` (or all of them) are cut, joined by a space."""
    kept, n_words, n_removed = [], [], []
    for text, at, is_copy in zip(texts.cast(pa.binary()), starts, whole):
        words = (text.as_py() or b"").split()
        n_words.append(len(words))
        if is_copy.as_py() and len(words) >= WINDOW:
            words = []
        elif at.is_valid:
            change = np.zeros(len(words) + 1, np.int64)
            places = np.unique(np.array(at.as_py(), np.int64))
            change[places] += 1
            change[places + WINDOW] -= 1
            words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        n_removed.append(n_words[-1] - len(words))
        kept.append(b" ".join(words).decode(errors="replace"))
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
        ["text", "n_words", "n_removed"],
    )


def _in_several_documents(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` whose ``keys`` occur under several ids, with the smallest as ``first``.

    The keys are written before the join, so that Spark can split the rows of
    a very common key among tasks.
    """
    first = rows.groupBy(*keys).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    first = staged(first.where("first < last").drop("last"), "repeated-keys")
    return rows.join(first, list(keys))


def repeated_passages(docs: DataFrame, text: str = "text") -> DataFrame:
    """Where documents repeat earlier ones: ``doc_id``, ``text_hash``, ``starts``, ``is_copy``.

    ``starts`` are the first words of the repeated windows.  Only documents
    with a repeat have a row; the hash tells rows that share an id apart.
    """
    numbered = docs.where(F.col("doc_id").isNotNull() & F.col(text).isNotNull())
    numbered = numbered.select("doc_id", F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))

    digests = staged(numbered.select("doc_id", "text_hash", F.unhex(F.md5("text")).alias("digest")), "digests")
    copies = _in_several_documents(digests, "digest").where("doc_id > first")
    copies = staged(copies.select("doc_id", "text_hash").distinct(), "copies")

    anchors_in = F.arrow_udf(anchors_of, "array<struct<anchor: long, at: int>>")
    anchors = numbered.select("doc_id", "text_hash", F.inline(anchors_in("text")))
    anchors = staged(anchors.join(copies, ["doc_id", "text_hash"], "left_anti"), "anchors")
    seeds = (
        _in_several_documents(anchors, "anchor")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("at").alias("seeds"))
    )
    windows_in = F.arrow_udf(windows_around, "array<struct<anchor: long, window: long, at: int>>")
    windows = numbered.join(staged(seeds, "seeds"), ["doc_id", "text_hash"]).select(
        "doc_id", "text_hash", F.inline(windows_in("text", "seeds"))
    )
    repeats = (
        _in_several_documents(staged(windows, "windows"), "anchor", "window")
        .where("doc_id > first")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("at").alias("starts"))
        .select("doc_id", "text_hash", "starts", F.lit(False).alias("is_copy"))
    )
    none = F.lit(None).cast("array<int>")
    return repeats.unionByName(copies.select("*", none.alias("starts"), F.lit(True).alias("is_copy")))


def drop_repeated_passages(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without repeated passages, and with ``n_words`` and ``n_removed``.

    The text becomes its kept words joined by one space.
    """
    found = staged(repeated_passages(docs, text), "repeated-passages")
    names = [unused_name(docs, c) for c in ("of_doc", "of_text", "starts", "is_copy")]
    found = found.toDF(*names)
    same = (docs["doc_id"] == found[names[0]]) & (F.xxhash64(docs[text]) == found[names[1]])
    cut = unused_name(docs, "cut")
    cut_text = F.arrow_udf(cut_windows, "struct<text: string, n_words: long, n_removed: long>")
    copy = F.coalesce(names[3], F.lit(False))
    joined = docs.join(found, same, "left").withColumn(cut, cut_text(docs[text], names[2], copy))
    others = [docs[c] for c in docs.columns if c not in (text, "n_words", "n_removed")]
    return joined.select(
        *others, F.col(cut)["text"].alias(text), F.col(cut)["n_words"].alias("n_words"), F.col(cut)["n_removed"].alias("n_removed")
    )
