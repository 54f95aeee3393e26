"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has a bit for each bit of the 64-bit hashes of a text's word
shingles: 1 if more than half of the hashes have it set.  Documents whose
fingerprints differ in at most two bits are linked, and linked documents form
a component.

Equal fingerprints are first reduced to one.  The rest are indexed twice, by
each half.  If two fingerprints differ in at most two bits, then either their
first halves differ in at most one bit or their second halves are equal.  So a
fingerprint looks up the Hamming ball of radius one around its first half, and
its second half as it is, and the whole distance of each match is checked.
(Of two first halves that differ in one bit, one has that bit set, so clearing
set bits reaches every neighbour from one side, with half the lookups.)

Many fingerprints can share a half when a text has very many near copies.
Fingerprints that meet a bucket above ``crowded`` are not compared with each
other.  They are grouped by every fingerprint within one bit of them instead:
two of them differ in at most two bits exactly if they share such a point, and
at most 65 share one, so the work stays proportional to their number.

Defined results: a null text, or one without words, has fingerprint zero and
is linked like any other; repeated rows get the same result; null ids are
linked but never name a component.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areatrends.llm.components import connected_components
from areatrends.llm.frames import staged, unused_name

MAX_BITS = 2
HASH_SEED = 42
# Hashes whose bits are counted at once.
BLOCK = 1 << 16


def _fingerprint(text: bytes | None, shingle_words: int) -> int:
    # bytes.lower() and bytes.split() know only ASCII letters and white space.
    words = (text or b"").lower().split()
    if not words:
        return 0
    shifted = (words[i:] for i in range(min(shingle_words, len(words))))
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in zip(*shifted)), np.uint64, n
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        as_bytes = hashes[at : at + BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(as_bytes, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash fingerprint of a text as a long with the fingerprint's 64 bits."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        as_bytes = texts.cast(pa.binary())
        return pa.array((_fingerprint(t.as_py(), shingle_words) for t in as_bytes), pa.int64())

    return simhash(text)


def near_fingerprints(fingerprints: DataFrame, crowded: int = 256) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``f`` within two bits of each other.

    Fingerprints in a bucket of more than ``crowded`` are linked through a
    common neighbour rather than each with each; the components are the same.
    """
    f = F.col("f")
    first, second = F.shiftrightunsigned(f, 32), f.bitwiseAND(0xFFFFFFFF)
    bits = F.sequence(F.lit(0), F.lit(31))
    cleared = F.transform(
        F.filter(bits, lambda i: F.getbit(first, i) == 1),
        lambda i: first.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)),
    )

    def keys(part: int, values: Column) -> Column:
        return F.transform(values, lambda v: F.struct(F.lit(part).alias("part"), v.alias("half")))

    own = F.concat(keys(1, F.array(first)), keys(2, F.array(second)))
    index = fingerprints.select(F.explode(own).alias("key"), f.alias("b"))
    lookups = fingerprints.select(
        F.explode(F.concat(own, keys(1, cleared))).alias("key"), f.alias("a")
    )
    full = staged(index.groupBy("key").count().where(F.col("count") > crowded), "crowded-halves")
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    compared = (
        lookups.join(full, "key", "left_anti")
        .join(index, "key")
        .where((F.col("a") != F.col("b")) & (distance <= MAX_BITS))
        .select("a", "b")
    )
    met = lookups.join(full, "key", "left_semi").select(F.col("a").alias("f")).distinct()
    flipped = F.transform(
        F.sequence(F.lit(0), F.lit(63)),
        lambda i: f.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)),
    )
    points = met.select(f, F.explode(F.concat(F.array(f), flipped)).alias("point"))
    star = F.struct(F.min("f").alias("least"), F.collect_set("f").alias("all"))  # 65 at most
    through = (
        points.groupBy("point")
        .agg(star.alias("s"))
        .select(F.explode("s.all").alias("a"), F.col("s.least").alias("b"))
        .where((F.col("a") != F.col("b")) & (distance <= MAX_BITS))
    )
    return compared.unionByName(through)


def near_duplicates(docs: DataFrame, text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``f`` (fingerprint) and ``component_id`` (smallest id) of every document."""
    prints = docs.select("doc_id", fingerprint(docs[text], shingle_words).alias("f"))
    prints = staged(prints, "fingerprints")
    groups = staged(
        prints.groupBy("f").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")), "fingerprint-groups"
    )
    parts = staged(connected_components(near_fingerprints(groups)), "fingerprint-components")
    joined = groups.join(parts, groups["f"] == parts["node"], "left")
    root = F.coalesce("component", "f")
    least = joined.groupBy(root.alias("root")).agg(F.min("first").alias("component_id"))
    # Only fingerprints that several documents share or that have a neighbour need a lookup.
    shared = (
        joined.where("n > 1 or component is not null")
        .select("f", root.alias("root"))
        .join(least, "root")
        .select("f", "component_id")
    )
    return prints.join(staged(shared, "fingerprint-roots"), "f", "left").select(
        "doc_id", "f", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, text: str = "text", shingle_words: int = 3) -> DataFrame:
    """One document of each component, the one with the smallest id.

    A document is an id with a text: different texts under one id are judged
    apart, and of those in one component a hash of the text decides.  Documents
    without an id come after all others.  Of rows that repeat both, one stays.
    """
    own = F.struct(
        docs["doc_id"].isNull().alias("no_id"), docs["doc_id"], F.xxhash64(docs[text]).alias("text_hash")
    )
    keyed = docs.select(own.alias("doc_id"), docs[text])
    found = staged(near_duplicates(keyed, text, shingle_words), "near-duplicates")
    key = unused_name(docs, "document")
    dropped = staged(
        found.where("doc_id <> component_id").select(F.col("doc_id").alias(key)).distinct(), "near-duplicate-ids"
    )
    repeated = staged(
        found.where("doc_id = component_id").groupBy(F.col("doc_id").alias(key)).count().where("count > 1").select(key),
        "repeated-ids",
    )
    kept = docs.withColumn(key, own).join(dropped, key, "left_anti")
    once = kept.join(repeated, key, "left_semi").dropDuplicates([key]).select(*docs.columns)
    return kept.join(repeated, key, "left_anti").select(*docs.columns).unionByName(once)
