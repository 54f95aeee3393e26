"""Weekly and daily aggregates kept current while stored counts arrive as a stream.

Rows may arrive in any order and long after their date; there is no
watermark, because a late row must still update its old week or date.  The
state therefore holds one entry per (week, zip) or per date, a set bounded by
areas times calendar span, not by the number of rows.

Each micro-batch emits the groups it changed (update mode) and writes them
to ``<output>/batch_id=<n>``, replacing that folder if the batch is replayed
after a failure.  The current result is, per key, the row of the newest
batch, so a restart from the checkpoint neither loses nor double counts.
Every ``COMPACT_EVERY``-th batch writes the whole current result instead of its
changes, so a reader needs no folder before that, however long the stream runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areatrends import schemas
from areatrends.functions.calendar import week_start

DEFAULT_MAX_FILES_PER_TRIGGER = 8
COMPACT_EVERY = 16


def counts_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int) -> DataFrame:
    """Append-only stream of stored counts landing as Parquet files in ``source_dir``."""
    return (
        spark.readStream.schema(schemas.COUNTS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
        .select("date", "zip", "cases")
    )


def _newest_rows(batches: DataFrame, first: int, last: int, keys: Sequence[str]) -> DataFrame:
    """Per key, the values of its newest batch from ``first`` to ``last``."""
    values = [c for c in batches.columns if c not in (*keys, "batch_id")]
    newest = F.max_by(F.struct(*values), "batch_id").alias("_v")
    recent = batches.where(F.col("batch_id").between(first, last))
    return recent.groupBy(*keys).agg(newest).select(*keys, *[f"_v.{v}" for v in values])


def _versioned_sink(output_dir: str, keys: Sequence[str]):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if (batch_id + 1) % COMPACT_EVERY == 0:
            changes = batch.withColumn("batch_id", F.lit(batch_id))
            before = batch.sparkSession.read.parquet(output_dir).where(F.col("batch_id") < batch_id)
            batch = _newest_rows(before.unionByName(changes), batch_id - COMPACT_EVERY, batch_id, keys)
        batch.write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}")

    return write_batch


def latest_versions(spark: SparkSession, output_dir: str, keys: Sequence[str]) -> DataFrame:
    """Current result of a versioned sink: per key, the values of the newest batch."""
    try:
        batches = spark.read.parquet(output_dir)
    except AnalysisException:
        raise ValueError(f"no micro-batch has written to {output_dir} yet") from None
    last = max(int(f.rsplit("batch_id=", 1)[1].split("/")[0]) for f in batches.inputFiles())
    whole = (last + 1) // COMPACT_EVERY * COMPACT_EVERY - 1
    return _newest_rows(batches, whole, last, keys)


def drain(query_df: DataFrame, output_dir: str, checkpoint_dir: str, keys: Sequence[str]) -> None:
    """Run an aggregate over everything that has arrived, from where its checkpoint stopped."""
    query = (
        query_df.writeStream.outputMode("update")
        .foreachBatch(_versioned_sink(output_dir, keys))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def weekly_cases_stream(counts: DataFrame) -> DataFrame:
    """Streaming ``week, zip, cases`` (max minus min of the week's totals)."""
    return counts.groupBy(week_start(F.col("date")).alias("week"), "zip").agg(
        (F.max("cases") - F.min("cases")).alias("cases")
    )


def daily_totals_stream(counts: DataFrame) -> DataFrame:
    """Streaming ``date, case_sum`` (sum of the date's non-NULL totals)."""
    return counts.groupBy("date").agg(F.sum("cases").alias("case_sum"))


def streaming_weekly_cases(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = DEFAULT_MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Drain the count files now in ``source_dir`` and return the current weekly cases."""
    stream = weekly_cases_stream(counts_stream(spark, source_dir, max_files_per_trigger))
    drain(stream, output_dir, checkpoint_dir, ["week", "zip"])
    return latest_versions(spark, output_dir, ["week", "zip"])


def streaming_daily_totals(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = DEFAULT_MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Drain the count files now in ``source_dir`` and return the current daily totals."""
    stream = daily_totals_stream(counts_stream(spark, source_dir, max_files_per_trigger))
    drain(stream, output_dir, checkpoint_dir, ["date"])
    return latest_versions(spark, output_dir, ["date"])
