"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept and is written to the
shared checkpoint folder, so a lost executor or a failed stage never repeats
earlier ones.  All stages but the last return documents with their columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from areatrends.llm.frames import staged
from areatrends.llm.lines import drop_boilerplate
from areatrends.llm.mixing import mix_documents
from areatrends.llm.packing import pack_documents
from areatrends.llm.quality import filter_by_quality
from areatrends.llm.simhash import drop_near_duplicates

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
TOKENIZER = "byte_bpe_50k.json"


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with cut-offs learnt from ``labels``."""
    return filter_by_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats on many of them."""
    return drop_boilerplate(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or sampled until their sources have the wanted shares."""
    return mix_documents(docs, SOURCE_WEIGHTS, MIX_SHARE)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences for training."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", remove_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
