"""Surrogate keys, insert-only change sets and key lookups.

Keys are dense and follow natural-key order without a global window: rows are
range-partitioned on the natural key and numbered within each partition, and
each partition's offset is the running total of the rows in earlier
partitions, one number per partition. The numbered rows are written as Parquet first, so that the
partition bounds sampled by the range shuffle are fixed before the offsets are counted, and a task retried
after an executor loss gets the same keys. The count then reads one column of them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import COMPRESSION, new_work_dir

# Bits of a monotonically increasing id that hold the row's position in its partition.
_POSITION_BITS = 33

# Rows per partition of keyed output, about a hundred megabytes of typical warehouse rows, and
# the fewest rows worth a partition of their own.
ROWS_PER_FILE = 1_000_000
MIN_ROWS_PER_FILE = 50_000


@dataclass
class KeyedRows:
    """Rows with their new surrogate keys, and how many keys were issued."""

    frame: DataFrame
    count: int


def assign_surrogate_keys(
    df: DataFrame,
    natural_key: str | list[str],
    key_column: str,
    high_water: int = 0,
    partitions: int | None = None,
    keep_null_keys: bool = False,
) -> KeyedRows:
    """Add ``key_column`` = high_water + rank of ``natural_key`` (ascending, NULLs first, from 1).

    ``df`` must hold each natural key once; a key may span several columns.
    Rows with a NULL in a single-column natural key are dropped unless
    ``keep_null_keys``. The result does not depend on partitioning or input
    order. Only one count per range partition reaches the driver, so what it
    holds is bounded by the partition count, not by the data.
    """
    spark = df.sparkSession
    cols = [natural_key] if isinstance(natural_key, str) else list(natural_key)
    order = [F.col(c).asc_nulls_first() for c in cols]
    # Without a given number, adaptive execution merges neighbouring ranges by their size: a small dimension is one task.
    ranges = [partitions, *order] if partitions else order
    src = df if keep_null_keys or len(cols) > 1 else df.where(F.col(cols[0]).isNotNull())
    numbered = (
        src.repartitionByRange(*ranges)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)))
    )
    path = new_work_dir(spark, "numbered")
    numbered.write.parquet(path, compression=COMPRESSION)
    numbered = spark.read.schema(numbered.schema).parquet(path)
    sizes = {r["_part"]: r["_n"] for r in numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect()}
    offsets, running = [], 0
    for part in range(max(sizes, default=-1) + 1):
        offsets.append(running)
        running += sizes.get(part, 0)
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets] or [F.lit(0)]).cast("array<bigint>"),
                          F.col("_part") + 1)
    key = (F.lit(int(high_water)) + offset + F.col("_pos") + F.lit(1)).cast("bigint")
    # Keys are fixed per row now, so adjacent partitions can merge: a small dimension is not
    # written as one file per shuffle partition.
    # Enough partitions to keep every core busy reading it back, but no tiny files for small tables.
    parallel = spark.sparkContext.defaultParallelism
    files = max(math.ceil(running / ROWS_PER_FILE), min(parallel, math.ceil(running / MIN_ROWS_PER_FILE)))
    files = max(1, min(len(offsets) or 1, files))
    return KeyedRows(numbered.coalesce(files).select(key.alias(key_column), *df.columns), running)


def with_surrogate_keys(
    df: DataFrame,
    natural_key: str | list[str],
    key_column: str,
    high_water: int = 0,
    partitions: int | None = None,
    keep_null_keys: bool = False,
) -> DataFrame:
    """``df`` with dense surrogate keys in natural-key order; see assign_surrogate_keys."""
    return assign_surrogate_keys(df, natural_key, key_column, high_water, partitions, keep_null_keys).frame


def surrogate_keys(df: DataFrame, natural_key: str, key_column: str, high_water: int = 0) -> DataFrame:
    """Dense keys for the distinct non-NULL values of ``natural_key``."""
    distinct = df.select(natural_key).where(F.col(natural_key).isNotNull()).distinct()
    return with_surrogate_keys(distinct, natural_key, key_column, high_water).select(natural_key, key_column)


def new_rows_only(source: DataFrame, target: DataFrame, natural_key: str, target_key: str | None = None) -> DataFrame:
    """Source rows whose natural key the target lacks; NULL keys never match and are kept.

    Only the target's key column is read, and the difference is one anti join.
    """
    tk = target_key or natural_key
    keys = target.select(F.col(tk).alias("_tk")).where(F.col("_tk").isNotNull())
    return source.join(keys, F.col(natural_key) == F.col("_tk"), "left_anti")


def lookup_keys(
    df: DataFrame,
    dimension: DataFrame,
    column: str,
    dim_natural_key: str,
    dim_key: str,
    out_column: str | None = None,
) -> DataFrame:
    """Add the dimension's surrogate key for ``column``; a NULL or missing match gives NULL.

    The dimension holds each natural key once, so the left join adds no rows.
    The join strategy is left to the planner: it broadcasts the dimension only
    when its measured size is below the broadcast threshold.
    """
    out_column = out_column or dim_key
    m = dimension.select(F.col(dim_natural_key).alias("_nk"), F.col(dim_key).alias(out_column))
    return df.join(m, F.col(column) == F.col("_nk"), "left").drop("_nk")


def max_key(df: DataFrame, key_column: str) -> int:
    """Highest key in ``df``, 0 when empty (a one-row aggregate)."""
    v = df.agg(F.max(key_column)).first()[0]
    return int(v) if v is not None else 0
