"""The Merkle manifest against a plain tree built level by level."""

from __future__ import annotations

import hashlib
import random

import pytest

from areatrends.llm import manifest

SCHEMA = "source string, key long, leaf string, claimed string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[str]]:
    """Root, and per leaf its siblings level by level, joined."""
    proofs = ["" for _ in leaves]
    held = [[i] for i in range(len(leaves))]
    nodes = leaves
    while len(nodes) > 1:
        above, held_above = [], []
        for start in range(0, len(nodes), 16):
            run = nodes[start : start + 16]
            for at, node in enumerate(run):
                for leaf in held[start + at]:
                    proofs[leaf] += "".join(run[:at] + run[at + 1 :])
            above.append(digest("".join(run)))
            held_above.append([leaf for below in held[start : start + 16] for leaf in below])
        nodes, held = above, held_above
    return nodes[0], proofs


def check(spark, sizes: dict[str | None, int], part_levels: int) -> None:
    rows = [
        (source, key, digest(f"{source}:{key}"), digest("other" if key % 7 == 3 else f"{source}:{key}"))
        for source, n in sizes.items()
        for key in range(n)
    ]
    random.Random(1).shuffle(rows)
    got = manifest.prove_leaves(spark.createDataFrame(rows, SCHEMA).repartition(5), part_levels).collect()
    assert len(got) == len(rows)

    sources = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([digest(f"{s}:{k}") for k in range(sizes[s])]) for s in sources}
    root, above = plain_tree([trees[s][0] for s in sources])
    for row in got:
        subroot, proofs = trees[row.source]
        assert (row.subroot, row.root) == (subroot, root)
        siblings = "".join(step.before + step.after for step in row.path)
        assert siblings == proofs[row.key] + above[sources.index(row.source)]
        assert row.verified == (row.key % 7 != 3) == (row.folded_root == root)


def test_proofs_equal_a_plain_tree_over_several_rounds(spark):
    check(spark, {None: 1, "": 16, "b": 17, "ä": 1300, "a": 290, "z": 257}, part_levels=1)


def test_proofs_within_one_part_each(spark):
    check(spark, {"a": 40, "b": 300}, part_levels=3)


def test_many_sources_share_the_upper_tree(spark):
    check(spark, {f"s{i}": 1 + i % 3 for i in range(40)}, part_levels=1)


def test_repeated_rows_null_keys_and_an_empty_table(spark):
    leaf = digest("x")
    rows = [("a", None, leaf, leaf), ("a", 1, leaf, leaf), ("a", 1, leaf, leaf)]
    got = manifest.prove_leaves(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.verified for r in got] == [True] * 3
    assert {r.root for r in got} == {digest(leaf * 3)}
    assert manifest.prove_leaves(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("values, text", [(("é", None, 12), "2:é-2:12"), ((None, "", 0), "-0:1:0")])
def test_leaf_digest_counts_bytes_and_tells_null_from_empty(spark, values, text):
    df = spark.createDataFrame([values], "a string, b string, c int")
    assert df.select(manifest.leaf_digest(df.a, df.b, df.c)).first()[0] == digest(text)
