"""The operators applied to the tables of a folder, with production parameters.

Each function takes ``(spark, tables_dir)`` and reduces its operator's result
to ids, counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areatrends.llm import (
    credentials,
    lines,
    mixing,
    neighbours,
    packing,
    personal,
    quality,
    repeats,
    simhash,
    tokens,
    urls,
)

TOKEN_LIMIT = 4096
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096."""
    counted = _table(spark, tables_dir, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        tokens.token_count(F.col("text"), _tokenizer("piece_bpe_32k.model")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of one and a half times all words takes of every document."""
    docs = _table(spark, tables_dir, "documents")
    return mixing.mix_counts(docs, SOURCE_WEIGHTS, MIX_SHARE)


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its source's boilerplate lines, and how many went."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    before = F.size(F.split("text", "\n"))
    cleaned = lines.drop_boilerplate(docs.withColumn("n_lines", before))
    return cleaned.select(
        "doc_id",
        F.col("n_lines").cast("long").alias("n_lines"),
        (F.col("n_lines") - F.when(F.col("text") == "", 0).otherwise(F.size(F.split("text", "\n"))))
        .cast("long")
        .alias("n_removed"),
        "text",
    )


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many repeat an earlier one, and a digest of the rest."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeats.drop_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    measured = quality.measure(_table(spark, tables_dir, "documents"))
    measured = quality.staged(measured, "quality-measures")
    cutoffs = quality.choose_cutoffs(measured, _table(spark, tables_dir, "labels"))
    judged = quality.judge(measured, quality.staged(cutoffs, "cutoffs"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *(F.col(f"m.{c}") for c in counts), "base_failed", "kept")


def _spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return F.array_join(parts, ",")


def _count_of(kind: str) -> Column:
    return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _spans_digest(docs: DataFrame, base_kinds: tuple[str, ...]) -> DataFrame:
    """Counts per base kind, a digest of the base spans, and all spans as text."""
    kinds = F.array(*map(F.lit, base_kinds))
    base = F.filter("found", lambda s: F.array_contains(kinds, s["kind"]))
    return docs.select(
        "doc_id",
        *map(_count_of, base_kinds),
        F.sha2(_spans_text(base), 256).alias("base_sha256"),
        _spans_text(F.col("found")).alias("spans"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    docs = _table(spark, tables_dir, "documents")
    found = docs.select("doc_id", credentials.find_secrets(F.col("text")).alias("found"))
    return _spans_digest(found, ("assign", "access", "hex"))


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of up to 1,024 tokens."""
    docs = _table(spark, tables_dir, "documents")
    return packing.pack_documents(docs, _tokenizer("byte_bpe_50k.json")).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        "step_id",
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = _table(spark, tables_dir, "documents")
    found = docs.select("doc_id", personal.find_personal_data(F.col("text")).alias("found"))
    return _spans_digest(found, personal.RULE_KINDS)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the URL of each page is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    judged = urls.judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), rules)
    return judged.drop("url")
