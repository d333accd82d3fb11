"""CSV export of the fact and the cube.

Files are written by all tasks in parallel, range-partitioned on the sort key
so that the parts, taken in name order, hold the rows in key order. Each part
carries the header line, so any CSV reader, Spark included, reads the folder
as one table. Values are written unchanged: no trimming, quotes escaped by
doubling, NULL as an empty field and the empty string as "". ``read_csv`` gives the same values back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.olap import CUBE_LEVELS, ROW_LEVELS, wide_cube

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# What the reader puts for a quoted empty field, to tell it from NULL; no text holds this character.
_EMPTY = "\x00"


def write_csv(df: DataFrame, path: str, order_by: list[str] | None = None) -> str:
    out = df
    if order_by:
        out = df.repartitionByRange(*[F.col(c) for c in order_by]).sortWithinPartitions(*order_by)
    out.write.mode("errorifexists").options(**CSV_OPTIONS, emptyValue='""').csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.options(**CSV_OPTIONS, emptyValue=_EMPTY)
    if schema is not None:
        reader = reader.schema(T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields]))
    else:
        reader = reader.option("inferSchema", "false")
    df = reader.csv(path)
    text = {n for n, t in df.dtypes if t == "string"}
    return df.select(*[F.when(df[f"`{c}`"] == _EMPTY, "").otherwise(df[f"`{c}`"]).alias(c) if c in text else df[f"`{c}`"]
                       for c in df.columns])


def write_cube_csv(cube: DataFrame, path: str, members: list[tuple[str, str, str]] | None = None) -> str:
    """The cube with its date levels as row labels.

    By default one line per cell names its genre, media type and artist, a layout that stays the same
    however many artists sell. With explicit ``members`` these (genre, media type, artist) triples
    stand across instead.
    """
    if members is None:
        return write_csv(cube.select(*CUBE_LEVELS, "total_amount"), path, CUBE_LEVELS)
    return write_csv(wide_cube(cube, members), path, ROW_LEVELS)
