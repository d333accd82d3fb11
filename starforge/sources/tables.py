"""Reading source tables with their declared schemas.

A file is checked against the declared schema before any other work: a
missing column, or one whose type cannot be read as the declared one without
loss, fails the job naming the table and column. Extra columns are ignored and
values are not changed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import model
from ..spec import TableSpec


class SchemaMismatch(ValueError):
    """A source file does not hold a declared column in a readable type."""


_INTEGRAL_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}


def _decimal_digits(t: T.DataType) -> tuple[int, int] | None:
    if isinstance(t, T.DecimalType):
        return t.precision - t.scale, t.scale
    rank = _INTEGRAL_RANK.get(type(t))
    return {1: (3, 0), 2: (5, 0), 3: (10, 0), 4: (19, 0)}.get(rank) if rank else None


def readable_without_loss(found: T.DataType, declared: T.DataType) -> bool:
    """Whether every value of ``found`` converts to ``declared`` exactly."""
    if found == declared:
        return True
    if type(declared) in _INTEGRAL_RANK and type(found) in _INTEGRAL_RANK:
        return _INTEGRAL_RANK[type(found)] <= _INTEGRAL_RANK[type(declared)]
    if isinstance(declared, T.DecimalType):
        digits = _decimal_digits(found)
        return digits is not None and digits[0] <= declared.precision - declared.scale and digits[1] <= declared.scale
    if isinstance(declared, T.TimestampNTZType):
        return isinstance(found, T.DateType)
    if isinstance(declared, T.StringType):
        return isinstance(found, (T.StringType, T.VarcharType, T.CharType))
    return False


def conform(df: DataFrame, spec: TableSpec, renames: dict[str, str] | None = None) -> DataFrame:
    """Select the declared columns in declared order and types, after validating them.

    ``renames`` maps a declared column to the file's column that holds it.
    """
    renames = renames or {}
    fields = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for c in spec.columns:
        src = renames.get(c.name, c.name)
        if src not in fields:
            raise SchemaMismatch(f"table {spec.name}: column {src} is missing")
        if not readable_without_loss(fields[src], c.spark_type):
            raise SchemaMismatch(
                f"table {spec.name}: column {src} is {fields[src].simpleString()}, "
                f"not readable as {c.spark_type.simpleString()}")
        expr = F.col(src)
        if fields[src] != c.spark_type:
            expr = expr.cast(c.spark_type)
        cols.append(expr.alias(c.name))
    return df.select(*cols)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    source_dir: str,
    name: str,
    specs: dict[str, TableSpec] | None = None,
    renames: dict[str, str] | None = None,
) -> DataFrame:
    """One source table, whole, with its declared column names and types."""
    specs = specs or model.SOURCE_TABLES
    return conform(spark.read.parquet(table_path(source_dir, name)), specs[name], renames)


def read_tables(
    spark: SparkSession,
    source_dir: str,
    names: list[str] | None = None,
    specs: dict[str, TableSpec] | None = None,
) -> dict[str, DataFrame]:
    specs = specs or model.SOURCE_TABLES
    return {n: read_table(spark, source_dir, n, specs) for n in (names or list(specs))}


def scan_table(df: DataFrame, columns: list[str] | dict[str, str] | None = None) -> DataFrame:
    """A table whole, or a list of its columns, optionally renamed (new name -> column)."""
    if columns is None:
        return df
    if isinstance(columns, dict):
        return df.select(*[F.col(src).alias(dst) for dst, src in columns.items()])
    return df.select(*columns)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table, repeats included, as (table_name, row_count); one job for all tables."""
    return reduce(lambda a, b: a.unionByName(b), [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n, df in tables.items()
    ])
