"""Erasing the personal data of customers who stopped buying from all that nightly builds stored in one place."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import SOURCE_TABLES
from ..session import saved
from ..sources import fs
from ..sources.store import TableStore

#: What says who a customer is or where they live. Keys, ids and the country stay.
PERSONAL = [c for c in SOURCE_TABLES["store_customer"].column_names if not c.endswith("_id") and c != "country"]
BILLING = ["billing_address", "billing_city", "billing_state", "billing_postal_code"]


def active_customers(invoices: DataFrame, cutoff: str) -> DataFrame:
    """Ids of the customers with an invoice dated ``cutoff`` or later."""
    return invoices.where(F.col("invoice_date") >= F.lit(cutoff).cast("timestamp_ntz")).select("customer_id").dropna().distinct()


def erase_inactive(df: DataFrame, active: DataFrame) -> DataFrame:
    """``df`` with the personal columns of inactive customers emptied; rows without a customer id stay as they are."""
    known = active.select(F.col("customer_id").alias("_active"))
    stays = F.col("_active").isNotNull() | F.col("customer_id").isNull()
    personal = [c for c in df.columns if c in PERSONAL + BILLING]
    found = df.join(known, F.col("customer_id") == F.col("_active"), "left")
    return found.select(*[F.when(stays, F.col(c)).alias(c) if c in personal else F.col(c) for c in df.columns])


def erase_customer_data(spark: SparkSession, root: str, cutoff: str) -> list[str]:
    """Erase inactive customers from every table under ``root`` that has a customer id and personal columns.

    Who is inactive follows from the staged invoices, whose dates and ids stay, so a stopped run can simply be
    repeated. Each store publishes its erased tables together and then retires all earlier versions. Folders
    with the old values are removed if this process wrote them; those of earlier processes
    are returned, for whoever runs the stores to remove.
    """
    # written, since the staged invoices themselves are replaced before all tables are done
    active = saved(active_customers(TableStore(spark, f"{root}/staging").table("stg_invoice"), cutoff), "active")
    left = []
    for stage in fs.list_dirs(spark, root):
        store = TableStore(spark, f"{root}/{stage}")
        base, changes = store.manifest(), {}
        for name, entry in base.tables.items():
            columns = set(entry.struct.names)
            if "customer_id" in columns and columns & {*PERSONAL, *BILLING}:
                erased = erase_inactive(store.table(name, base), active)
                changes[name] = replace(entry, paths=[store.write_folder(name, erased, entry.partition_by)], schema=erased.schema.json())
        if changes:
            store.publish(changes, base)
            left += [path for path in store.keep_versions(1) if fs.exists(spark, path)]
    return left
