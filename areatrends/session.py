"""Where jobs put intermediate tables: the cluster's shared checkpoint folder.

Jobs that land staging tables, scratch copies or streaming checkpoints put
them under the folder that the session names in ``spark.checkpoint.dir``,
which on a cluster is shared storage that survives the loss of an executor.
Only a local-mode session without that setting falls back to a fresh local
folder, because there the driver's disk is the only disk.

Results are read from these folders lazily, so jobs leave them in place.  Write
a result inside ``temporary_work`` to have them deleted afterwards.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_local_fallback: dict[str, str] = {}
# The work folders made inside each open ``temporary_work`` block.
_temporary: list[list[str]] = []


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up once in local mode."""
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; on a cluster it must name a shared folder"
        )
    if master not in _local_fallback:
        _local_fallback[master] = tempfile.mkdtemp(prefix="areatrends-")
    return _local_fallback[master]


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named path under the shared checkpoint folder.

    Nothing is created; the first writer to the path creates it.
    """
    root = checkpoint_root(spark)
    path = f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
    for made in _temporary:
        made.append(path)
    return path


@contextmanager
def temporary_work(spark: SparkSession) -> Iterator[None]:
    """Delete the work folders that jobs made inside the block when it ends, also by an error.

    Write or collect results inside the block: DataFrames that jobs returned
    there can't be read afterwards.  Only folders with names made up by
    ``new_work_dir`` in the block are deleted.
    """
    made: list[str] = []
    _temporary.append(made)
    try:
        yield
    finally:
        _temporary[:] = [other for other in _temporary if other is not made]
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
