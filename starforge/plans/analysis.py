"""Runnable analyses over a folder of source extracts: teams, baskets, cohorts, subtotals, recommendations and accounts.

As in ``jobs``, each takes a session and the folder of the raw extracts and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import attributes, baskets, hierarchy, recommend, reconcile, reports
from ..operators.cleanse import dedupe_stored
from ..operators.dimensions import join_dates
from ..session import new_work_dir, saved
from ..sources.store import TableStore
from ..sources.tables import read_tables
from . import erasure, jobs


def team_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each employee's own sales and those of the whole team below them."""
    w = jobs.warehouse(spark, source_dir)
    own = w["fact_sales"].groupBy("employee_key").agg(F.sum("total_amount").alias("_sold"))
    staff = w["dim_employee"].join(own, "employee_key", "left").select(
        "employee_id", "reports_to", F.coalesce("_sold", F.lit(0)).cast("decimal(20,2)").alias("own_sales"))
    summed = staff.select("employee_id", "reports_to", F.lit(1).cast("long").alias("team_size"), F.col("own_sales").alias("team_sales"))
    teams = hierarchy.team_sums(summed, "employee_id", "reports_to", ["team_size", "team_sales"])
    return teams.join(staff, "employee_id").select("employee_id", "team_size", "own_sales", "team_sales")


def also_bought_artists(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """For each artist the k others most often bought on the same invoice."""
    sales = jobs.extract_sales(spark, source_dir)
    t = dedupe_stored(read_tables(spark, source_dir, ["album", "artist"]))
    artists = t["album"].join(t["artist"].select("artist_id"), "artist_id", "left_semi").select("album_id", "artist_id")
    found = baskets.bought_together(sales.select("invoice_id", "album_id").join(artists, "album_id"), "invoice_id", "artist_id", k)
    return found.select(F.col("item").alias("artist_id"), "position", F.col("other").alias("other_artist_id"), F.col("shared").alias("shared_invoices"))


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buying customers and revenue per starting month and months since."""
    w = jobs.warehouse(spark, source_dir)
    return reports.customer_retention(w["fact_sales"], w["dim_date"])


def filter_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every value of every dimension attribute that sales reach, with its sales."""
    return attributes.filter_values(jobs.warehouse(spark, source_dir))


def load_reconciliation(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Lines and money per year and outcome of a load; left-out lines are written as ``left_out_lines`` under ``root``."""
    t = read_tables(spark, source_dir, ["invoice_line", "invoice", "track", "store_customer"])
    # written, since two tables are made from it
    classified = saved(reconcile.classify_lines(t["invoice_line"], t["invoice"], t["track"], t["store_customer"]), "classified-lines")
    store = TableStore(spark, root or new_work_dir(spark, "reconciliation"))
    store.replace("left_out_lines", classified.where(F.col("outcome") != reconcile.LOADED))
    return store.replace("line_outcomes", reconcile.outcome_report(classified))


def billing_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices billed at another amount than their lines add up to, and lines billed on no invoice."""
    t = dedupe_stored(read_tables(spark, source_dir, ["invoice", "invoice_line"]))
    return reconcile.billing_differences(t["invoice"], t["invoice_line"])


def composer_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per composer, each of a track's several composers counted."""
    w = jobs.warehouse(spark, source_dir)
    return reports.composer_sales(w["fact_sales"], w["dim_track"])


def sales_all_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and buyers from single months to the grand total, with and without country and genre."""
    w = jobs.warehouse(spark, source_dir)
    return reports.sales_all_levels(w["fact_sales"], w["dim_date"], w["dim_customer"], w["dim_genre"])


def recommended_tracks(spark: SparkSession, source_dir: str, k: int = 10, cutoff: str = "2025-01-01") -> DataFrame:
    """For each customer the ``k`` tracks they are likeliest to buy next, learned from sales before ``cutoff``."""
    w = jobs.warehouse(spark, source_dir)
    before = w["dim_date"].where(F.col("date") < F.lit(cutoff).cast("date"))
    sold = join_dates(w["fact_sales"], before.select("date_key", "year"))
    bought = saved(sold.select(F.col("customer_key").alias("customer"), F.col("track_key").alias("item")).dropna().distinct(), "bought")
    kinds = w["dim_track"].select(F.col("track_key").alias("item"), F.col("genre_key").alias("kind"))
    return (recommend.recommend(bought, kinds, k)
            .join(w["dim_customer"].select(F.col("customer_key").alias("customer"), "customer_id"), "customer")
            .join(w["dim_track"].select(F.col("track_key").alias("item"), "track_id"), "item")
            .select("customer_id", "position", "track_id", "score"))


def erase_customer_data(spark: SparkSession, source_dir: str, cutoff: str = "2024-01-01", root: str | None = None) -> DataFrame:
    """A nightly build under ``root``, then the customer dimension after inactive customers were erased there."""
    root = root or new_work_dir(spark, "erasure")
    jobs.nightly_warehouse_build(spark, source_dir, root=root)
    erasure.erase_customer_data(spark, root, cutoff)
    return jobs.published_warehouse(spark, root)["dim_customer"]
