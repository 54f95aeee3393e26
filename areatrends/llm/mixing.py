"""Mixing sources to target weights by capped water-filling.

Every source gets words in proportion to its weight, but at most
``max_epochs`` times its own words.  What a capped source cannot use goes to
the others by weight, until none is above its cap.  A source then repeats all
its documents a whole number of times, and a seeded draw gives some of them
one repetition more.

The draw orders a source's documents by a seeded hash of their id.  Hash
cells below a border are taken whole; the documents in the border cell are
taken in part, by their first words, so that even a source of a few long
documents meets its target to within rounding.  The border is found from sums
per cell, twice refined, so no source is ever sorted or gathered.

Defined results: a null text has no words; a null source is a source of its
own; documents with equal or null ids share a draw; a source without words or
without a positive weight gets nothing; reruns agree.  Everything runs in
Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from areatrends.llm.frames import staged, unused_name
from areatrends.llm.words import WORD, word_count

# Cells per refinement of the seeded order.
CELLS = 4096


def sized(docs: DataFrame, source: str = "source", text: str = "text") -> DataFrame:
    """``doc_id``, ``source`` and ``size`` (words) of every document."""
    return docs.select("doc_id", docs[source].alias("source"), word_count(docs[text]).alias("size"))


def repeating_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``sources`` with a ``weight``, dealt in turn by source name, null last.

    ``sources`` has one row per source, so the ordering is a small one.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    return sources.withColumn(
        "weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), place)
    )


def water_fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ``weight``) with a ``target`` of words.

    Each turn raises the level that uncapped sources share by weight and caps
    those above their limit; it ends when no source is newly capped.  A turn
    is one aggregate over the sources and returns one row.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    weight = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
    level, n_capped = 0.0, -1
    while True:
        capped = weight * level > cap
        row = sources.agg(
            F.sum("source_size").alias("size"),
            F.coalesce(F.sum(F.when(capped, cap)), F.lit(0.0)).alias("spent"),
            F.coalesce(F.sum(F.when(~capped, weight)), F.lit(0.0)).alias("weight"),
            F.count_if(capped).alias("n_capped"),
        ).first()
        if not row["size"] or row["n_capped"] == n_capped or not row["weight"]:
            break
        n_capped = row["n_capped"]
        level = max(level, (share * row["size"] - row["spent"]) / row["weight"])
    return sources.withColumn("target", F.least(weight * level, cap))


def _cell(doc_id: Column, seed: int, depth: int) -> Column:
    """The document's cell at a depth: another 12 bits of its seeded hash."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 12 * depth) % CELLS


def _border(sizes: DataFrame, seed: int, depth: int) -> DataFrame:
    """Per source, the cell in which the running sum of words reaches ``rest``.

    ``sizes`` has ``source``, ``doc_id``, ``size`` and ``rest``.  Returns
    ``source``, ``cell``, and ``left``: the words still wanted from that cell,
    with ``cell_size``, the words that it holds.
    """
    per_cell = sizes.groupBy("source", _cell(F.col("doc_id"), seed, depth).alias("cell")).agg(
        F.sum("size").alias("cell_size"), F.max("rest").alias("rest")
    )
    before = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("rest") - F.coalesce(F.sum("cell_size").over(before), F.lit(0))
    return (
        per_cell.withColumn("left", left)
        .where((F.col("left") >= 0) & (F.col("cell_size") > 0))
        .groupBy("source")
        .agg(*(F.max_by(c, "cell").alias(c) for c in ("left", "cell_size")), F.max("cell").alias("cell"))
    )


def plan_mix(
    sizes: DataFrame,
    sources: DataFrame,
    share: float,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """How often each source is read: one row per source.

    ``whole`` repetitions for all its documents; one more for those before the
    border (``cell1``, then ``cell2``) of the seeded order; and the ``part``
    of it for those in the border cell.
    """
    targets = water_fill(sources, share, max_epochs)
    epochs = F.col("target") / F.greatest("source_size", F.lit(1))
    targets = targets.withColumn("whole", F.floor(epochs)).withColumn(
        "rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))
    )
    targets = staged(targets, "mix-targets")

    def with_source(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        right = right.withColumnRenamed("source", "of_source")
        same = left["source"].eqNullSafe(right["of_source"])
        return left.join(right, same, how).drop("of_source")

    wanted = with_source(sizes.select("source", "doc_id", "size"), targets.select("source", "rest"), "inner")
    first = staged(_border(wanted, seed, 1), "mix-border")
    inside = with_source(
        sizes.select("source", "doc_id", "size"),
        first.select("source", F.col("cell").alias("cell1"), F.col("left").alias("rest")),
        "inner",
    ).where(_cell(F.col("doc_id"), seed, 1) == F.col("cell1"))
    second = _border(inside, seed, 2)
    plan = with_source(targets, first.select("source", F.col("cell").alias("cell1")), "left")
    return with_source(
        plan,
        second.select(
            "source",
            F.col("cell").alias("cell2"),
            F.least(F.lit(1.0), F.col("left") / F.col("cell_size")).alias("part"),
        ),
        "left",
    )


def words_taken(doc_id: Column, size: Column, plan: Column, seed: int = 0) -> Column:
    """Words that the mix takes of a document, repetitions counted, as a long."""
    cell1, cell2 = _cell(doc_id, seed, 1), _cell(doc_id, seed, 2)
    at_border = cell1 == plan["cell1"]
    extra = (
        F.when((cell1 < plan["cell1"]) | (at_border & (cell2 < plan["cell2"])), size)
        .when(at_border & (cell2 == plan["cell2"]), F.round(size * plan["part"]))
        .otherwise(0)
    )
    return (F.coalesce(plan["whole"], F.lit(0)) * size + extra).cast("long")


def _with_plan(docs: DataFrame, source: str, plan: DataFrame, name: str) -> DataFrame:
    key = unused_name(docs, "of_source")
    plan = plan.select(F.col("source").alias(key), F.struct(*plan.columns).alias(name))
    return docs.join(plan, docs[source].eqNullSafe(plan[key]), "left").drop(key)


def _sizes_and_plan(
    docs: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    sizes = staged(sized(docs), "mix-sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = staged(repeating_weights(sources, weights), "mix-sources")
    return sizes, staged(plan_mix(sizes, sources, share, max_epochs, seed), "mix-plan")


def mix_counts(
    docs: DataFrame,
    weights: tuple[float, ...],
    share: float,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` of every document.

    ``weights`` are dealt to the sources in turn, by name; ``share`` is the
    size of the mix as a multiple of all words.
    """
    sizes, plan = _sizes_and_plan(docs, weights, share, max_epochs, seed)
    return _with_plan(sizes, "source", plan, "plan").select(
        "doc_id",
        "size",
        "plan.source_size",
        "plan.target",
        words_taken(F.col("doc_id"), F.col("size"), F.col("plan"), seed).alias("taken"),
    )


def mix_documents(
    docs: DataFrame,
    weights: tuple[float, ...],
    share: float,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its own columns.

    A document in the border cell ends with a row that has only its first
    words.  Parameters as for ``mix_counts``.
    """
    _, plan = _sizes_and_plan(docs, weights, share, max_epochs, seed)
    name, size = unused_name(docs, "plan"), unused_name(docs, "size")
    taken, piece = unused_name(docs, "taken"), unused_name(docs, "piece")
    planned = _with_plan(docs, "source", plan, name).withColumn(size, word_count(docs["text"]))
    planned = planned.withColumn(taken, words_taken(F.col("doc_id"), F.col(size), F.col(name), seed))
    # One element per repetition: the words that it takes.
    whole = F.floor(F.col(taken) / F.greatest(size, F.lit(1))).cast("int")
    rest = F.col(taken) - whole * F.col(size)
    part = F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<long>"))
    repeated = planned.withColumn(
        piece, F.explode(F.concat(F.array_repeat(F.col(size), whole), part))
    )
    spaced_words = F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    first_words = F.array_join(F.slice(spaced_words, 1, F.col(piece).cast("int")), "")
    text = F.when(F.col(piece) < F.col(size), first_words).otherwise(F.col("text"))
    return repeated.withColumn("text", text).select(*docs.columns)
