"""Merkle manifest of a dataset, with an inclusion proof for every row.

Every row is a leaf.  The leaves of one source, in the order of their keys,
form a tree: ``FANOUT`` neighbouring nodes become the SHA-256 of their joined
digests until one is left.  The sources' roots form one more tree in the same
way, whose root stands for the whole dataset.

The leaves are dealt out in aligned parts, each of which hashes its own
subtree.  The parts then find all nodes above it by a butterfly exchange.  In
each round, the parts that stand at the same place in ``FANOUT`` neighbouring
subtrees swap the roots of these, and every part hashes the node above for
itself.  After the last round a part knows its tree's root and all siblings on
the way there, so nothing has to be sent back down.  A tree of ``n`` parts
takes ``log(n)`` rounds to the base ``FANOUT``, and no task sees more than one
part or one swap.

Defined results: rows without a source form a source of their own, which comes
first; null keys come first within a source; rows that repeat a key are leaves
of their own, ordered by digest; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from areatrends.llm.frames import staged

FANOUT = 16
# Levels of the tree that a part hashes by itself: 4,096 leaves.
PART_LEVELS = 3

STEPS = "array<struct<before: string, after: string>>"


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of the values: each its UTF-8 length, a colon and its text, or ``-`` if null."""

    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _runs(digests: list[str]) -> Iterator[list[str]]:
    return (digests[i : i + FANOUT] for i in range(0, len(digests), FANOUT))


def _levels(leaves: list[str], total: int, most: int) -> list[list[str]]:
    """The leaves of a part and the nodes above them, up to the part's own root."""
    levels = [leaves]
    while total > 1 and len(levels) <= most:
        levels.append([_digest("".join(run)) for run in _runs(levels[-1])])
        total = -(-total // FANOUT)
    return levels


def _numbered(leaves: DataFrame, part_levels: int) -> DataFrame:
    """Each leaf with its ``place`` in its tree, its ``part`` and the tree's ``total`` of leaves.

    Range partitions hold the leaves in order, so a place is the place within
    the partition plus the number of the tree's leaves in earlier ones.
    """
    order = ("tree", "key", "leaf", "row")
    ordered = leaves.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order)
    ordered = ordered.sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    ordered = staged(ordered.drop("row").withColumn("slice", F.shiftright("at", 33)), "manifest-leaves")
    slices = ordered.groupBy("tree", "slice").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        "tree",
        "slice",
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(whole).alias("total"),
    )
    placed = ordered.join(staged(slices, "manifest-slices"), ["tree", "slice"])
    placed = placed.select("tree", "key", "leaf", "claimed", "total", (F.col("at") + F.col("shift")).alias("place"))
    return placed.withColumn("part", F.floor(F.col("place") / FANOUT**part_levels))


def _part_roots(numbered: DataFrame, part_levels: int) -> DataFrame:
    """``tree``, ``part``, ``parts`` (of the tree) and the part's own root as ``digest``."""

    def root(part: pa.Table) -> pa.Table:
        first = part.slice(0, 1)
        leaves = part.sort_by("place")["leaf"].to_pylist()
        digest = _levels(leaves, first["total"][0].as_py(), part_levels)[-1][0]
        return first.select(["tree", "part", "total"]).append_column("digest", pa.array([digest]))

    roots = numbered.select("tree", "part", "total", "place", "leaf").groupBy("tree", "part")
    roots = roots.applyInArrow(root, "tree string, part long, total long, digest string")
    parts = F.ceil(F.col("total") / FANOUT**part_levels)
    return roots.select("tree", "part", parts.alias("parts"), "digest")


def _exchange(roots: DataFrame) -> DataFrame:
    """``tree``, ``part``, the tree's root as ``digest``, and the siblings on the way as ``path``."""
    state = roots.withColumn("path", F.array().cast(STEPS))
    most = roots.agg(F.max("parts")).first()[0] or 0
    span = 1
    while span < most:
        state = _swap(state, span)
        span *= FANOUT
    return state


def _swap(state: DataFrame, span: int) -> DataFrame:
    """One round: from the roots of subtrees of ``span`` parts to those above them."""
    subtree = F.floor(F.col("part") / span)
    side = subtree % FANOUT
    # The last subtree can have fewer parts than the others, so each serves several of their places.
    here = F.least(F.lit(span), F.col("parts") - subtree * span)
    places = F.sequence(F.col("part") % span, F.when(side == 0, here).otherwise(span) - 1, here)
    own = F.col("place") == F.col("part") % span
    sent = state.withColumn("place", F.explode(places)).select(
        "tree",
        "parts",
        F.floor(subtree / FANOUT).alias("above"),
        "place",
        F.struct(
            side.alias("side"), "digest", F.when(own, F.col("part")).alias("part"), F.when(own, F.col("path")).alias("path")
        ).alias("node"),
    )
    met = sent.groupBy("tree", "parts", "above", "place").agg(F.sort_array(F.collect_list("node")).alias("nodes"))

    def joined(nodes: Column) -> Column:
        return F.array_join(F.transform(nodes, lambda node: node["digest"]), "")

    climbed = met.select("tree", "parts", "nodes", F.sha2(joined(F.col("nodes")), 256).alias("up"), F.explode("nodes").alias("own"))
    step = F.struct(
        joined(F.filter("nodes", lambda node: node["side"] < F.col("own.side"))).alias("before"),
        joined(F.filter("nodes", lambda node: node["side"] > F.col("own.side"))).alias("after"),
    )
    # A tree that already has one root waits for the larger ones.
    growing = F.col("parts") > span
    return climbed.where("own.part is not null").select(
        "tree",
        F.col("own.part").alias("part"),
        "parts",
        F.when(growing, F.col("up")).otherwise(F.col("own.digest")).alias("digest"),
        F.when(growing, F.concat("own.path", F.array(step))).otherwise(F.col("own.path")).alias("path"),
    )


def _proofs(numbered: DataFrame, paths: DataFrame, part_levels: int) -> DataFrame:
    """Every leaf with its ``path`` and with the root that its claimed digest leads to."""
    key = numbered.schema["key"]
    schema = StructType.fromDDL(f"tree string, leaf string, path {STEPS}, folded_root string").add(key)

    def prove(part: pa.Table, above: pa.Table) -> pa.Table:
        part = part.sort_by("place")
        levels = _levels(part["leaf"].to_pylist(), part["total"][0].as_py(), part_levels)
        upper = above["path"][0].as_py()
        found, folded = [], []
        for at, digest in enumerate(part["claimed"].to_pylist()):
            path = []
            for level in levels[:-1]:
                start = at - at % FANOUT
                path.append(
                    {"before": "".join(level[start:at]), "after": "".join(level[at + 1 : start + FANOUT])}
                )
                at //= FANOUT
            found.append(path + upper)
            for step in found[-1]:
                digest = _digest(step["before"] + digest + step["after"])
            folded.append(digest)
        steps = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        return pa.table(
            [part["tree"], part["leaf"], pa.array(found, steps), pa.array(folded, pa.string()), part["key"]],
            names=["tree", "leaf", "path", "folded_root", "key"],
        )

    by_part = ("tree", "part")
    return numbered.groupBy(*by_part).cogroup(paths.select(*by_part, "path").groupBy(*by_part)).applyInArrow(prove, schema)


def prove_leaves(leaves: DataFrame, part_levels: int = PART_LEVELS) -> DataFrame:
    """The proof of every leaf, and whether its claimed digest belongs to the dataset.

    ``leaves`` has the columns ``source`` (text), ``key``, ``leaf`` (its digest
    in the manifest) and ``claimed`` (the digest to check, which is ``leaf`` for
    an unchanged row).  Returns ``source``, ``key``, ``leaf``, ``subroot`` (the
    source's), ``root``, ``path`` (per level, the digests before and after the
    own node), ``folded_root`` (what the claimed digest and the path lead to)
    and ``verified``.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = staged(leaves.select(tree.alias("tree"), "key", "leaf", "claimed"), "manifest")
    numbered = _numbered(leaves, part_levels)
    parts = staged(_exchange(staged(_part_roots(numbered, part_levels), "manifest-parts")), "manifest-paths")

    subroots = parts.where("part = 0").select(
        F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("digest").alias("leaf"), F.col("digest").alias("claimed")
    )
    top = _numbered(subroots, part_levels)
    top_parts = staged(_exchange(staged(_part_roots(top, part_levels), "manifest-top")), "manifest-top-paths")
    sources = _proofs(top, top_parts, part_levels).select(
        F.col("key").alias("tree"), F.col("leaf").alias("subroot"), F.col("folded_root").alias("root"), F.col("path").alias("upper")
    )
    sources = staged(sources, "manifest-sources")

    whole = parts.join(sources, "tree").select("tree", "part", F.concat("path", "upper").alias("path"))
    proven = _proofs(numbered, whole, part_levels).join(sources.drop("upper"), "tree")
    return proven.select(
        F.when(F.col("tree") != "", F.substring("tree", 2, 2**31 - 1)).alias("source"),
        "key",
        "leaf",
        "subroot",
        "root",
        "path",
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
