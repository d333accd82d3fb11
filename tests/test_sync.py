"""A warehouse that follows its source, and the versions and staging tables that runs leave behind."""

import pytest
from builders import customer, employee, invoice, line, tables, track
from pyspark.sql import functions as F

from starforge.operators.dimensions import DIMENSION_ORDER, DIMENSIONS, KEY_OF, NATURAL_KEY_OF
from starforge.plans import jobs
from starforge.session import new_work_dir
from starforge.sources import fs


def source(spark, **changed):
    rows = {
        "artist": [(1, "Band"), (2, "Duo"), (3, None)], "genre": [(1, "Rock")], "media_type": [(1, "MP3")],
        "album": [(1, "LP", 1), (2, "EP", 2)], "track": [track(1, album=1), track(2, album=2), track(3, album=2, name=None)],
        "employee": [employee(1), employee(2, boss=1)], "store_customer": [customer(1, "USA", 1), customer(2, "France", 2)],
        "invoice": [invoice(1, 1, "2022-03-01 10:00:00"), invoice(2, 2, "2023-03-01 10:00:00"), invoice(3, 1, "2024-03-01 10:00:00")],
        "invoice_line": [line(1, 1, 1), line(2, 2, 2), line(3, 2, 1), line(4, 3, 3, 2), line(5, 3, 2)]}
    return tables(spark, **{**rows, **changed})


def by_natural_keys(w: dict) -> dict:
    """Every table's rows with surrogate keys replaced by the source ids they stand for."""
    ids = {KEY_OF[n]: w[n].select(F.col(KEY_OF[n]).alias("_k"), F.col(NATURAL_KEY_OF[n]).cast("string").alias("_id")) for n in DIMENSION_ORDER}
    found = {}
    for name, df in w.items():
        df = df.drop(KEY_OF[name])
        for key in [c for c in df.columns if c in ids]:
            df = df.join(ids[key], df[key] == F.col("_k"), "left").withColumn(key, F.col("_id")).drop("_k", "_id")
        found[name] = sorted(map(str, df.collect()))
    return found


def keys(df, name: str) -> dict:
    return {r[0]: r[1] for r in df.select(NATURAL_KEY_OF[name], KEY_OF[name]).collect()}


def test_the_same_night_twice_gives_the_same_warehouse(spark):
    root = new_work_dir(spark, "t-nights")
    for _ in range(3):
        jobs.build_warehouse(spark, source(spark), root)
    assert jobs.published_versions(spark, root) == [2, 3]
    first, second = (jobs.published_warehouse(spark, root, v) for v in (2, 3))
    assert all(sorted(map(str, first[n].collect())) == sorted(map(str, second[n].collect())) for n in first)
    assert all(len(fs.list_dirs(spark, f"{root}/warehouse/{n}")) == 2 for n in DIMENSIONS)


def test_staging_tables_are_replaced_in_place(spark, odd):
    root = new_work_dir(spark, "t-staging")
    for _ in range(3):
        jobs.stage_tables(spark, odd, root)
    customers = jobs.staged_customer(spark, odd, root)
    assert customers.count() == spark.read.parquet(f"{odd}/store_customer.parquet").count()
    assert len(jobs.staging_area(spark, root).manifest().tables) == 9
    assert len(fs.list_dirs(spark, f"{root}/stg_track")) == 2
