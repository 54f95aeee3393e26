"""Population estimates from a spreadsheet-style CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns taken from the export, by header name (matched without regard to case).
POPULATION_COLUMNS = {"year": "int", "zip": "int", "population": "bigint"}


def population_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read ``year, zip, population`` by header name from CSV exports under ``path``.

    Every field is read as text (no inference pass), columns are picked by
    name whatever their order or case, and values are cast to the fixed
    types; an empty field is NULL.  One row per data line, duplicates kept.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    by_lower = {c.lower(): c for c in raw.columns}
    missing = [name for name in POPULATION_COLUMNS if name not in by_lower]
    if missing:
        raise ValueError(f"population export lacks columns {missing}; has {raw.columns}")
    return raw.select(*[
        F.trim(F.col(f"`{by_lower[name]}`")).cast(kind).alias(name)
        for name, kind in POPULATION_COLUMNS.items()
    ])
