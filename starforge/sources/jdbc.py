"""Reading a relational store in parallel slices over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    query: str | None = None,
    partition_column: str | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
    fetch_size: int = 10000,
) -> DataFrame:
    """A table or query result read by ``num_partitions`` tasks in ranges of ``partition_column``.

    The bounds come from one MIN/MAX query, so the slices cover the data
    exactly: Spark's first slice also takes values below the lower bound and
    NULLs, the last one values above the upper bound, and each boundary value
    belongs to exactly one slice. ``partition_column`` is written as the
    database expects it in SQL, quoted if need be.
    """
    if (table is None) == (query is None):
        raise ValueError("give either a table or a query")
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    source = table if table is not None else f"({query}) q"
    if partition_column is None:
        reader = spark.read.format("jdbc").option("url", url).options(**props)
        return reader.option("dbtable", source).load()
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = (
        spark.read.format("jdbc").option("url", url).options(**props)
        .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {source}")
        .load().first()
    )
    lo, hi = bounds[0], bounds[1]
    reader = spark.read.format("jdbc").option("url", url).options(**props).option("dbtable", source)
    if lo is None:
        return reader.load()
    lo, hi = int(lo), int(hi)
    return (
        reader.option("partitionColumn", partition_column)
        .option("lowerBound", str(lo))
        .option("upperBound", str(hi if hi > lo else lo + 1))
        .option("numPartitions", str(max(1, n)))
        .load()
    )
