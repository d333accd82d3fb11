"""Star-schema model of the sales warehouse and the builders of its rows.

Each dimension is described by data: its source table, natural key, surrogate
key, attribute columns and the references it resolves to other dimensions'
keys. One generic builder turns any such description into rows; the load jobs
add keys and decide which rows are new.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import model
from .keys import lookup_keys


@dataclass(frozen=True)
class Lookup:
    """Replace ``column`` with the surrogate key ``key`` of ``dimension``."""

    column: str
    dimension: str
    key: str


@dataclass(frozen=True)
class DimensionSpec:
    name: str
    source: str
    natural_key: str
    key: str
    columns: tuple  # attribute column names and Lookup entries, in output order


DIMENSIONS: dict[str, DimensionSpec] = {d.name: d for d in (
    DimensionSpec("dim_artist", "artist", "artist_id", "artist_key", ("name",)),
    DimensionSpec("dim_genre", "genre", "genre_id", "genre_key", ("name",)),
    DimensionSpec("dim_media_type", "media_type", "media_type_id", "media_type_key", ("name",)),
    DimensionSpec("dim_employee", "employee", "employee_id", "employee_key",
                  ("first_name", "last_name", "title", "reports_to", "hire_date")),
    DimensionSpec("dim_customer", "store_customer", "customer_id", "customer_key",
                  ("first_name", "last_name", "company", "address", "city", "state", "country", "postal_code")),
    DimensionSpec("dim_album", "album", "album_id", "album_key",
                  ("title", Lookup("artist_id", "dim_artist", "artist_key"))),
    DimensionSpec("dim_track", "track", "track_id", "track_key",
                  ("name", Lookup("album_id", "dim_album", "album_key"),
                   Lookup("media_type_id", "dim_media_type", "media_type_key"),
                   Lookup("genre_id", "dim_genre", "genre_key"), "composer", "milliseconds", "bytes")),
)}

DATE_DIMENSION = DimensionSpec("dim_date", "invoice", "date", "date_key", ("day", "month", "year", "quarter"))

# Load order: every dimension after the dimensions it looks up; the fact last.
DIMENSION_ORDER = ["dim_artist", "dim_genre", "dim_media_type", "dim_employee",
                   "dim_customer", "dim_album", "dim_track", "dim_date"]
FACT = "fact_sales"
WAREHOUSE_TABLES = DIMENSION_ORDER + [FACT]
REPORT_ORDER = ["dim_artist", "dim_album", "dim_track", "dim_genre", "dim_media_type",
                "dim_date", "dim_employee", "dim_customer", "fact_sales"]

KEY_OF = {**{d.name: d.key for d in DIMENSIONS.values()}, "dim_date": "date_key", FACT: "sales_key"}
NATURAL_KEY_OF = {**{d.name: d.natural_key for d in DIMENSIONS.values()}, "dim_date": "date",
                  FACT: "invoice_line_id"}

FACT_COLUMNS = ["sales_key", "invoice_line_id", "date_key", "customer_key", "track_key", "album_key",
                "genre_key", "media_type_key", "employee_key", "quantity", "unit_price", "total_amount"]

# The stored fact has one more column, by which its files are split, so that a report on one year
# reads that year's files only.
SALE_YEAR = "sale_year"
PARTITION_BY = {FACT: [SALE_YEAR]}


def warehouse_schemas(source_specs: dict | None = None) -> dict[str, T.StructType]:
    """Declared schemas of the eight dimensions and the fact, derived from the source columns."""
    specs = source_specs or model.SOURCE_TABLES
    out: dict[str, T.StructType] = {}
    for d in DIMENSIONS.values():
        src = specs[d.source]
        fields = [T.StructField(d.key, T.LongType()), T.StructField(d.natural_key, T.LongType())]
        for c in d.columns:
            if isinstance(c, Lookup):
                fields.append(T.StructField(c.key, T.LongType()))
            else:
                fields.append(T.StructField(c, src.column(c).spark_type))
        out[d.name] = T.StructType(fields)
    out["dim_date"] = T.StructType([T.StructField("date_key", T.LongType()), T.StructField("date", T.DateType())]
                                   + [T.StructField(c, T.IntegerType()) for c in ("day", "month", "year", "quarter")])
    money = T.DecimalType(10, 2)
    out[FACT] = T.StructType(
        [T.StructField(c, T.LongType()) for c in FACT_COLUMNS[:9]]
        + [T.StructField("quantity", T.IntegerType()), T.StructField("unit_price", money),
           T.StructField("total_amount", money), T.StructField(SALE_YEAR, T.IntegerType())])
    return out


def join_dates(rows: DataFrame, dates: DataFrame, how: str = "inner") -> DataFrame:
    """Join fact rows to (some) rows of the date dimension; ``dates`` needs its ``date_key`` and ``year``.

    Rows that hold their year are matched on it as well. That changes no result, but lets a filter on
    the dates reach the files of the fact.
    """
    side = dates.withColumnsRenamed({"date_key": "_date_key"}).withColumn("_year", F.col("year"))
    match = F.col("date_key") == F.col("_date_key")
    if SALE_YEAR in rows.columns:
        match &= F.col(SALE_YEAR) == F.col("_year")
    return rows.join(side, match, how).drop("_date_key", "_year")


def dimension_rows(source: DataFrame, spec: DimensionSpec, dims: dict[str, DataFrame]) -> DataFrame:
    """Natural key and attributes of a dimension, references resolved to keys.

    ``source`` must already hold one row per natural key (see dedupe_by_key).
    """
    out = source.where(F.col(spec.natural_key).isNotNull())
    names = [spec.natural_key]
    for c in spec.columns:
        if isinstance(c, Lookup):
            d = DIMENSIONS[c.dimension]
            out = lookup_keys(out, dims[c.dimension], c.column, d.natural_key, d.key, c.key)
            names.append(c.key)
        else:
            names.append(c)
    return out.select(*names)


def date_rows(invoices: DataFrame) -> DataFrame:
    """One row per calendar date holding an invoice, with day, month, year and quarter.

    Every given invoice row counts, repeats included. The distinct dates are
    bounded by the calendar, not by the data volume.
    """
    dates = invoices.select(F.to_date("invoice_date").alias("date")).where(F.col("date").isNotNull()).distinct()
    return dates.select(
        "date",
        F.dayofmonth("date").alias("day"),
        F.month("date").alias("month"),
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
    )


def extract_sales(lines: DataFrame, invoices: DataFrame, tracks: DataFrame, customers: DataFrame) -> DataFrame:
    """Sellable lines: each joined to its invoice, track and customer; a line missing any is dropped.

    All four inputs must hold one row per key. The invoice and customer join
    first, on the smaller side, so the line stream is shuffled twice: by
    invoice and by track.
    """
    inv = invoices.select("invoice_id", "customer_id", "invoice_date").join(
        customers.select("customer_id", "support_rep_id"), "customer_id", "inner")
    trk = tracks.select("track_id", "album_id", "genre_id", "media_type_id")
    return (
        lines.select("invoice_line_id", "invoice_id", "track_id", "quantity", "unit_price")
        .join(inv, "invoice_id", "inner")
        .join(trk, "track_id", "inner")
        .select("invoice_line_id", "invoice_id", "track_id", "customer_id", "invoice_date", "quantity",
                "unit_price", "album_id", "genre_id", "media_type_id", "support_rep_id")
    )


def fact_rows(
    lines: DataFrame, invoices: DataFrame, tracks: DataFrame, customers: DataFrame, dims: dict[str, DataFrame]
) -> DataFrame:
    """Fact rows without the sales key: seven dimension keys, quantity, price, line amount and year of sale.

    Keys are resolved on the invoice and track sides before they meet the
    line stream, so the lines take part in two joins only. A NULL or dangling
    reference gives a NULL key and keeps the row.
    """
    inv = invoices.select("invoice_id", "customer_id", "invoice_date").join(
        customers.select("customer_id", "support_rep_id"), "customer_id", "inner")
    inv = lookup_keys(inv, dims["dim_customer"], "customer_id", "customer_id", "customer_key")
    inv = lookup_keys(inv, dims["dim_employee"], "support_rep_id", "employee_id", "employee_key")
    inv = inv.withColumn("_date", F.to_date("invoice_date"))
    inv = lookup_keys(inv, dims["dim_date"], "_date", "date", "date_key")
    inv = inv.select("invoice_id", "date_key", "customer_key", "employee_key", F.year("_date").alias(SALE_YEAR))
    trk = tracks.select("track_id", "album_id", "genre_id", "media_type_id")
    trk = lookup_keys(trk, dims["dim_track"], "track_id", "track_id", "track_key")
    trk = lookup_keys(trk, dims["dim_album"], "album_id", "album_id", "album_key")
    trk = lookup_keys(trk, dims["dim_genre"], "genre_id", "genre_id", "genre_key")
    trk = lookup_keys(trk, dims["dim_media_type"], "media_type_id", "media_type_id", "media_type_key")
    trk = trk.select("track_id", "track_key", "album_key", "genre_key", "media_type_key")
    return (
        lines.select("invoice_line_id", "invoice_id", "track_id", "quantity", "unit_price")
        .where(F.col("invoice_line_id").isNotNull())
        .join(inv, "invoice_id", "inner")
        .join(trk, "track_id", "inner")
        .select("invoice_line_id", "date_key", "customer_key", "track_key", "album_key", "genre_key",
                "media_type_key", "employee_key", "quantity", "unit_price",
                (F.col("quantity") * F.col("unit_price")).cast("decimal(10,2)").alias("total_amount"), SALE_YEAR)
    )
