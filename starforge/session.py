"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings a warehouse job wants: adaptive execution re-plans joins from
# measured sizes, splits skewed partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Of written tables. Sorted keys, of which the warehouse has many, take far less space than with Spark's default.
COMPRESSION = "zstd"

# Parts of a split table that a task writes side by side.
OPEN_PARTS = 16


def build_session(master: str | None = None, app_name: str = "starforge", **conf: str) -> SparkSession:
    """A session with the recommended settings and any given overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local session without that setting gets a fresh folder of its own,
    so that tests and single-machine runs work; a cluster must name one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        root = tempfile.mkdtemp(prefix="starforge-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A folder under the shared checkpoint folder for one run's written tables."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/starforge/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def unsorted_parts(spark: SparkSession, split: list[str] | None) -> Iterator[None]:
    """Within it, a task keeps a file open for each part of a split table instead of sorting its rows by part.

    Such a sort would hold or spill all rows of a task. With more parts than OPEN_PARTS Spark sorts the rest.
    Nothing changes for a table that is not split.
    """
    if not split:
        yield
        return
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, max(int(before), OPEN_PARTS))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def saved(df: DataFrame, label: str, split: list[str] | None = None) -> DataFrame:
    """The rows of ``df``, written to the shared checkpoint folder, split by columns if need be, and read back.

    Later steps read the files, so their plans stay small and a lost executor repeats nothing before them.
    """
    path = new_work_dir(df.sparkSession, label)
    with unsorted_parts(df.sparkSession, split):
        df.write.partitionBy(*split or []).parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
