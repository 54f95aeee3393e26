"""Quality rules whose cut-offs carry a guarantee against rejecting good documents.

Fixed floors reject documents that are too short or mostly repeat themselves.
Beyond them, one score tells how far a document goes towards or beyond the
usual limits of symbols, repeated lines, repeated wording and long words; the
worst of the four counts.  The score has a cut-off per stratum, such as per
language, chosen on labelled documents: a cut-off is allowed only if an exact
binomial test shows that it rejects at most a set share of the stratum's good
documents above the floors.

Cut-offs are tested from the mildest on, up to the first that fails.  That
order is fixed before any label is seen, so each test may use the stratum's
whole error, and only the strata share the error between them: with
probability ``1 - error`` every stratum loses at most ``max_false_rejection``
of its good documents.  Among the allowed cut-offs, the one that rejects most
labelled bad documents wins, then the mildest.

A stratum needs ``log(error / strata) / log(1 - max_false_rejection)`` labelled
good documents to get a cut-off: 299 if it is the only one, 437 if there are
four, with the default values.  With fewer, not even a cut-off that rejects none
of them passes the test.

Defined results: a null text has no words and is rejected as too short; a null
stratum is a stratum of its own; a stratum with too few labels, or none, gets
no cut-off and keeps every document above the floors; labels with a null id
or value are ignored, and an id with several labels counts as bad if one is.
A text counts once per stratum, however many labelled documents hold it, and as
bad if one of them is: copies are no further evidence.
Repeated rows are judged alike.  Everything runs in Spark's own expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from areatrends.llm.frames import staged, unused_name
from areatrends.llm.words import WORD, let, word_array

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Usual limits of ordinary prose, at which a measure scores 1.
SYMBOLS_PER_WORD = 0.1
REPEATED_LINES = 0.3
MEAN_WORD_LENGTH = 10
# Scores are counted in steps of 1/STEPS, up to HIGHEST.
STEPS = 10
HIGHEST = 10


def repeated_word_count(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the array.

    Windows are hashed and sorted with their positions, so equal ones become
    neighbours; the cost is ``n log n`` in the number of words.
    """

    def windows(w: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: F.struct(
                F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")
            ),
        )

    def repeated_starts(s: Column) -> Column:
        def has_equal_neighbour(x: Column, j: Column) -> Column:
            before = F.get(s, j - 1)["h"] == x["h"]
            after = F.get(s, j + 1)["h"] == x["h"]
            return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))

        return F.sort_array(F.transform(F.filter(s, has_equal_neighbour), lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            starts,
            F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
            lambda a, i: F.struct(
                i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")
            ),
            lambda a: a["n"],
        )

    counted = let(
        F.sort_array(windows(words)), lambda s: let(repeated_starts(s), lambda p: covered(p))
    )
    return F.when(F.size(words) > 3, counted).otherwise(0)


def text_measures(text: Column) -> Column:
    """Counts that the rules use, as a struct of longs.

    ``n_words``; ``word_chars``: characters in words; ``n_symbols``: characters
    among ``#*$%&|<>``; ``n_lines``: lines with a word; ``n_dup_lines``: those
    equal to an earlier one; ``n_repeat_words``: see ``repeated_word_count``.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    line_counts = let(
        lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("own"))
    )
    return let(
        F.struct(word_array(text).alias("words"), line_counts.alias("lines")),
        lambda x: F.struct(
            F.size(x["words"]).cast("long").alias("n_words"),
            F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, "#*$%&|<>", "")))
            .cast("long")
            .alias("n_symbols"),
            x["lines"]["all"].cast("long").alias("n_lines"),
            (x["lines"]["all"] - x["lines"]["own"]).cast("long").alias("n_dup_lines"),
            repeated_word_count(x["words"]).cast("long").alias("n_repeat_words"),
        ),
    )


def below_floor(m: Column) -> Column:
    """Whether the measures ``m`` fail a fixed floor, whatever the labels say."""
    too_repetitive = 100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"]
    return (m["n_words"] < MIN_WORDS) | too_repetitive


def score(m: Column) -> Column:
    """The greatest of the measures ``m`` relative to their usual limits, in steps of 1/``STEPS``."""
    words, lines = F.greatest(m["n_words"], F.lit(1)), F.greatest(m["n_lines"], F.lit(1))
    worst = F.greatest(
        m["n_symbols"] / (SYMBOLS_PER_WORD * words),
        m["n_dup_lines"] / (REPEATED_LINES * lines),
        100 * m["n_repeat_words"] / (MAX_REPEATED_PERCENT * words),
        m["word_chars"] / (MEAN_WORD_LENGTH * words),
    )
    return F.floor(STEPS * F.least(worst, F.lit(HIGHEST))).cast("int")


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed exactly in log space."""
    first = n * F.lit(math.log1p(-p))
    odds = math.log(p) - math.log1p(-p)

    def add(a: Column, i: Column) -> Column:
        term = a["term"] + F.log((n - i + 1) / i) + F.lit(odds)
        high = F.greatest(a["total"], term)
        total = high + F.log1p(F.exp(F.least(a["total"], term) - high))
        return F.struct(term.alias("term"), total.alias("total"))

    later = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(
        F.array().cast("array<long>")
    )
    start = F.struct(first.alias("term"), first.alias("total"))
    return F.exp(F.aggregate(later, start, add, lambda a: a["total"]))


def choose_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.01,
    error: float = 0.05,
) -> DataFrame:
    """Cut-offs per stratum from labelled documents: ``stratum`` and ``cutoff``.

    ``measured`` has ``doc_id``, ``stratum``, ``text_hash`` and ``m`` (``text_measures``);
    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  Documents whose
    ``score`` reaches the cut-off are to go; a stratum without one has no row.
    """
    votes = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    counts = (
        measured.where(~below_floor(F.col("m")))
        .join(votes, "doc_id")
        .groupBy("stratum", "text_hash", score(F.col("m")).alias("cutoff"))
        .agg(F.min("quality").alias("quality"))
        .groupBy("stratum", "cutoff")
        .agg(
            F.count_if(F.col("quality") == 1).alias("good"),
            F.count_if(F.col("quality") == 0).alias("bad"),
        )
    )
    # How many good and bad documents each cut-off rejects.
    group = Window.partitionBy("stratum")
    reached = group.orderBy(F.desc("cutoff")).rowsBetween(Window.unboundedPreceding, 0)
    counted = counts.select(
        "stratum",
        "cutoff",
        F.sum("good").over(group).alias("n_good"),
        F.sum("good").over(reached).alias("good_out"),
        F.sum("bad").over(reached).alias("bad_out"),
    )
    n_strata = counts.agg(F.count_distinct(F.struct("stratum")).alias("n_strata"))
    level = F.lit(error) / F.greatest("n_strata", F.lit(1))
    # A stricter cut-off rejects no fewer good documents, so after the first failure all fail.
    # Above the allowed rate the test cannot pass, so its sum stays short.
    passes = F.when(
        F.col("good_out") < max_false_rejection * F.col("n_good"),
        binomial_cdf(F.col("good_out"), F.col("n_good"), max_false_rejection) <= level,
    )
    return (
        counted.join(F.broadcast(n_strata))  # one row
        .where(passes & (F.col("bad_out") > 0))
        .groupBy("stratum")
        .agg(F.max_by("cutoff", F.struct("bad_out", "cutoff")).alias("cutoff"))
    )


def measure(docs: DataFrame, stratum: str = "lang", text: str = "text") -> DataFrame:
    """``doc_id``, ``stratum``, ``text_hash`` and the measures ``m`` of every document."""
    return docs.select(
        "doc_id",
        docs[stratum].alias("stratum"),
        F.xxhash64(docs[text]).alias("text_hash"),
        text_measures(docs[text]).alias("m"),
    )


def is_good(m: Column, cutoff: Column) -> Column:
    """Whether the measures ``m`` pass the floors and stay below ``cutoff``, if there is one."""
    return ~below_floor(m) & F.coalesce(score(m) < cutoff, F.lit(True))


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed`` (a floor) and ``kept`` (floors and cut-offs)."""
    limits = cutoffs.toDF("of_stratum", "cutoff")
    joined = measured.join(limits, F.col("stratum").eqNullSafe(F.col("of_stratum")), "left")
    return joined.select(
        *measured.columns,
        below_floor(F.col("m")).alias("base_failed"),
        is_good(F.col("m"), F.col("cutoff")).alias("kept"),
    )


def filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    text: str = "text",
    **risk: float,
) -> DataFrame:
    """The documents that pass the floors and the cut-offs, with their own columns.

    The texts are measured once and written with their measures, so the verdict
    only reads them again; they are never shuffled.
    """
    m, key, limit = (unused_name(docs, name) for name in ("m", "of_stratum", "cutoff"))
    measured = staged(docs.withColumn(m, text_measures(docs[text])), "quality-measures")
    labelled = measured.select(
        "doc_id", F.col(stratum).alias("stratum"), F.xxhash64(text).alias("text_hash"), F.col(m).alias("m")
    )
    cutoffs = staged(choose_cutoffs(labelled, labels, **risk), "cutoffs").toDF(key, limit)
    joined = measured.join(cutoffs, measured[stratum].eqNullSafe(F.col(key)), "left")
    return joined.where(is_good(F.col(m), F.col(limit))).select(*docs.columns)
