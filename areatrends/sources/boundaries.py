"""Area boundaries: GeoJSON features flattened to one row per feature."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# GeoJSON FeatureCollection, reduced to what the map needs.  ``geometry`` is
# declared as text so Polygon and MultiPolygon both survive verbatim, and the
# ZIP property as text so quoted and numeric ZIPs both parse.
FEATURE_COLLECTION = StructType([
    StructField("features", ArrayType(StructType([
        StructField("properties", StructType([
            StructField("ZIP", StringType()),
            StructField("COMMUNITY", StringType()),
        ])),
        StructField("geometry", StringType()),
    ]))),
])


def zip_from_text(zip_text: Column) -> Column:
    """ZIP property as an integer: digits, optionally a dot and zeros, after trimming."""
    trimmed = F.regexp_replace(zip_text, r"^\s+|\s+$", "")
    return F.when(
        trimmed.rlike(r"^[0-9]+(\.0+)?$"),
        F.regexp_extract(trimmed, r"^([0-9]+)", 1).try_cast("int"),
    )


def normalize_boundaries(features: DataFrame) -> DataFrame:
    """Give raw ``(zip text, community, geometry)`` features an integer ZIP.

    Keeps the trimmed raw text as ``zip_text`` for labels of features whose
    ZIP does not parse.
    """
    return features.select(
        zip_from_text(F.col("zip")).alias("zip"),
        F.regexp_replace(F.col("zip"), r"^\s+|\s+$", "").alias("zip_text"),
        "community",
        "geometry",
    )


def read_geojson_features(spark: SparkSession, path: str) -> DataFrame:
    """One row per feature of the GeoJSON FeatureCollection files under ``path``."""
    collections = spark.read.schema(FEATURE_COLLECTION).option("multiLine", True).json(path)
    return collections.select(F.inline("features")).select(
        F.col("properties.ZIP").alias("zip"),
        F.col("properties.COMMUNITY").alias("community"),
        "geometry",
    )


def boundary_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read GeoJSON boundaries into ``zip INT, community STRING, geometry STRING``."""
    return normalize_boundaries(read_geojson_features(spark, path)).select(
        "zip", "community", "geometry"
    )
