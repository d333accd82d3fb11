"""Daily summaries of who bought, from which the number of buyers in any period is estimated.

A summary is a sketch of the customers who bought in a country on a day. Sketches merge, so a customer who
bought on several days of a period counts once, and no report reads the sales again. They are stored
beside the warehouse, and a load only adds those of its own sales.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.dimensions import FACT
from ..sources.store import TableEntry, TableStore
from .warehouse import warehouse_tables

SUMMARIES = "daily_buyers"
# Registers per sketch as a power of 2; estimates are off by 0.8 % in the mean. Small groups are counted nearly exactly.
PRECISION = 14


def refresh_buyers(store: TableStore) -> DataFrame:
    """Bring the stored summaries up to date: ``region, date, buyers``, one sketch per load, country and day with sales.

    As with the stored cube, only fact files that are not covered yet are read, and everything is built anew
    if covered files are gone.
    """
    base = store.manifest()
    entry, fact = base.tables.get(SUMMARIES), base.tables[FACT]
    known = set(entry.covers) if entry and set(entry.covers) <= set(fact.paths) else set()
    new = [p for p in fact.paths if p not in known]
    if not entry or new or known != set(entry.covers):
        w = warehouse_tables(store, base)
        # a customer's many purchases of a day are one row before any join
        bought = store.read(FACT, replace(fact, paths=new)).select("customer_key", "date_key").distinct()
        sketches = (bought.join(w["dim_customer"].select("customer_key", F.col("country").alias("region")), "customer_key")
                    .join(w["dim_date"].select("date_key", "date"), "date_key")
                    .groupBy("region", "date").agg(F.hll_sketch_agg("customer_key", F.lit(PRECISION)).alias("buyers")))
        path = store.write_folder(SUMMARIES, sketches)
        store.publish({SUMMARIES: TableEntry([*(entry.paths if known else []), path], sketches.schema.json(), covers=fact.paths)}, base)
    return store.table(SUMMARIES)


def active_customers(summaries: DataFrame, dates: DataFrame, days: int = 30) -> DataFrame:
    """``region, date, active_customers``: buyers in the ``days`` days up to each of ``dates``, where there were any.

    Sketches of 2, 4, 8, ... days are merged from two of half that length, and two that overlap cover any
    number of days, since nobody counts twice. A year takes nine merges per country and day, not 365.
    """
    if days < 1:
        raise ValueError("a period has one day at least")

    def widened(rows: DataFrame, by: int) -> DataFrame:
        ends = F.explode(F.array("date", F.date_add("date", by)))
        return rows.withColumn("date", ends).groupBy("region", "date").agg(F.hll_union_agg("buyers").alias("buyers"))

    found, reach = summaries.groupBy("region", "date").agg(F.hll_union_agg("buyers").alias("buyers")), 1
    while reach < days:
        by = min(reach, days - reach)
        found, reach = widened(found, by), reach + by
    return found.join(dates.select("date").distinct(), "date", "left_semi").select(
        "region", "date", F.hll_sketch_estimate("buyers").cast("double").alias("active_customers"))


def customers_by_region(summaries: DataFrame) -> DataFrame:
    """``region, approx_customers``: buyers per country over all time, from the summaries alone."""
    return summaries.groupBy("region").agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("approx_customers"))
