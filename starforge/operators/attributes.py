"""The values that users can filter and group by, with their sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import saved
from .dimensions import DIMENSION_ORDER, KEY_OF

# Dimensions whose keys mostly occur in the same combinations: a track has one album, and a customer one employee.
TOGETHER = [["dim_track", "dim_album", "dim_genre", "dim_media_type"], ["dim_customer", "dim_employee"], ["dim_date"]]


def attributes_of(dimension: DataFrame) -> list[str]:
    """The columns that describe a dimension's rows: neither surrogate keys nor ids of the source."""
    return [c for c in dimension.columns if not c.endswith(("_key", "_id")) and c != "reports_to"]


def as_text(column: str, kind: T.DataType) -> Column:
    """A value as users write it; a point in time is given as its day."""
    value = F.to_date(column) if isinstance(kind, (T.TimestampType, T.TimestampNTZType)) else F.col(column)
    return value.cast("string")


def key_sums(fact: DataFrame) -> DataFrame:
    """``dimension, key, n, total``: sales per key of each dimension that the fact names.

    Keys that occur together are summed together first, so no task holds the keys of all dimensions at once,
    and only these sums are repeated per dimension.
    """
    found = None
    for names in TOGETHER:
        combined = fact.groupBy(*[KEY_OF[n] for n in names]).agg(F.count("*").alias("_n"), F.sum("total_amount").alias("_total"))
        keys = F.array(*[F.struct(F.lit(n).alias("dimension"), F.col(KEY_OF[n]).alias("key")) for n in names])
        rows = combined.select("_n", "_total", F.inline(keys))
        found = rows if found is None else found.unionByName(rows)
    return found.groupBy("dimension", "key").agg(F.sum("_n").alias("n"), F.sum("_total").cast("decimal(20,2)").alias("total"))


def filter_values(w: dict[str, DataFrame]) -> DataFrame:
    """``dimension, attribute, value, line_count, total_sales`` for every value that sales reach.

    The fact is summed per key of each dimension. Attributes only meet these sums, one row
    per dimension row, so more attributes cost no more reads of the fact. Sales without a match in a
    dimension count under NULL, as those with a missing value do. Artists are reached through the album.
    """
    sums = saved(key_sums(w["fact_sales"]), "key-sums", ["dimension"])

    found = None
    for name in DIMENSION_ORDER:
        per_key = sums.where(F.col("dimension") == ("dim_album" if name == "dim_artist" else name)).select("key", "n", "total")
        if name == "dim_artist":
            album = w["dim_album"].select("album_key", "artist_key")
            per_key = per_key.join(album, F.col("key") == F.col("album_key"), "left").select(F.col("artist_key").alias("key"), "n", "total")
        dimension = w[name]
        columns = attributes_of(dimension)
        values = F.array(*[F.struct(F.lit(c).alias("attribute"), as_text(c, dimension.schema[c].dataType).alias("value")) for c in columns])
        rows = (per_key.join(dimension.select(F.col(KEY_OF[name]).alias("_key"), *columns), F.col("key") == F.col("_key"), "left")
                .select(F.lit(name).alias("dimension"), "n", "total", F.inline(values)))
        found = rows if found is None else found.unionByName(rows)
    return found.groupBy("dimension", "attribute", "value").agg(
        F.sum("n").alias("line_count"), F.sum("total").cast("decimal(20,2)").alias("total_sales"))
