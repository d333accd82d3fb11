"""Accounting for every invoice line: loaded into the fact, or left out and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..model import INVOICE, INVOICE_LINE
from .cleanse import dedupe_stored, repeated_keys

LOADED = "loaded"


def classify_lines(lines: DataFrame, invoices: DataFrame, tracks: DataFrame, customers: DataFrame) -> DataFrame:
    """Every distinct invoice line row with its ``outcome``, the ``year`` of its invoice and its number of ``line_rows``.

    The first outcome that applies: ``repeated`` (deduplication keeps another row of this id), ``no line id``,
    ``no invoice``, ``no track``, ``no customer`` (the invoice's customer is unknown), ``loaded``. A row that is
    there n times and kept comes back twice: once as what becomes of it, and n - 1 times ``repeated``.
    Only lines whose id repeats are compared. Equal ones are counted first, so a line repeated very often is one
    row from then on.
    """
    columns = INVOICE_LINE.column_names
    rest = [F.col(c).asc_nulls_first() for c in columns if c != "invoice_line_id"]
    repeated, same = repeated_keys(lines, INVOICE_LINE.key)
    single = lines.join(repeated, same, "left_anti").select(*columns, F.lit(1).cast("long").alias("_n"), F.lit(True).alias("_first"))
    counted = lines.join(repeated, same, "left_semi").groupBy(*columns).agg(F.count("*").alias("_n"))
    first = F.row_number().over(Window.partitionBy("invoice_line_id").orderBy(*rest)) == 1
    # An invoice's customer is looked up beside the invoices, so the lines are not shuffled for it.
    buyers = customers.select(F.col("customer_id").alias("_customer")).distinct()
    billed = dedupe_stored({"invoice": invoices})["invoice"].join(buyers, F.col("customer_id") == F.col("_customer"), "left").select(
        F.col("invoice_id").alias("_invoice"), F.year("invoice_date").alias("year"), F.col("_customer").isNotNull().alias("_known"))
    found = (single.unionByName(counted.withColumn("_first", first))
             .join(billed, F.col("invoice_id") == F.col("_invoice"), "left")
             .join(tracks.select(F.col("track_id").alias("_track")).distinct(), F.col("track_id") == F.col("_track"), "left"))
    fate = (F.when(F.col("invoice_line_id").isNull(), "no line id").when(F.col("_invoice").isNull(), "no invoice")
            .when(F.col("_track").isNull(), "no track").when(~F.col("_known"), "no customer").otherwise(LOADED))
    one, others = F.struct(fate.alias("outcome"), F.lit(1).cast("long").alias("line_rows")), F.struct(
        F.lit("repeated").alias("outcome"), (F.col("_n") - F.col("_first").cast("int")).alias("line_rows"))
    fates = F.when(~F.col("_first"), F.array(others)).when(F.col("_n") > 1, F.array(one, others)).otherwise(F.array(one))
    return found.select(*columns, "year", F.inline(fates))


def outcome_report(classified: DataFrame) -> DataFrame:
    """Lines and money per year and outcome."""
    amount = F.col("quantity") * F.col("unit_price") * F.col("line_rows")
    return classified.groupBy("year", "outcome").agg(
        F.sum("line_rows").alias("line_count"), F.sum(amount).cast("decimal(20,2)").alias("amount"))


def billing_differences(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Invoices whose total differs from the sum of their lines, and invoice ids that only lines name.

    Both tables hold one row per key. Lines are summed per invoice before they meet the invoices. A missing
    total counts as 0; lines without an invoice id form one row.
    """
    billed = invoices.select(F.col("invoice_id").alias("_invoice"), "customer_id", "invoice_date", F.col("total").alias("billed_total"))
    sums = lines.groupBy("invoice_id").agg(F.count("*").alias("_lines"), F.sum(F.col("quantity") * F.col("unit_price")).alias("_amount"))
    amount = F.coalesce("_amount", F.lit(0)).cast("decimal(20,2)")
    difference = (F.coalesce("billed_total", F.lit(0)) - amount).cast("decimal(20,2)")
    return (sums.join(billed, F.col("invoice_id") == F.col("_invoice"), "full").where(F.col("_invoice").isNull() | (difference != 0))
            .select(F.coalesce("invoice_id", "_invoice").alias("invoice_id"), "customer_id", "invoice_date", "billed_total",
                    F.coalesce("_lines", F.lit(0)).alias("line_count"), amount.alias("line_total"), difference.alias("difference")))
