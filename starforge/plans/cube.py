"""The sales cube stored beside the warehouse, brought up to date by adding new sales only.

The cube is a table of partial sums: each refresh adds those of the fact files that it does not cover yet,
and readers add them up. The manifest names the covered files together with the sums, so a refresh that
stopped and runs again counts no sale twice and misses none.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.dimensions import FACT
from ..operators.olap import CUBE_LEVELS, coerce_join_keys, cube_from_fact
from ..sources.store import TableEntry, TableStore
from .warehouse import warehouse_tables

CUBE = "sales_cube"
# Folders of partial sums from which a refresh folds them into one.
MOST_PARTS = 32


def refresh_cube(store: TableStore) -> DataFrame:
    """Add the sales loaded since the last refresh to the stored cube; returns the cube.

    Where loads only added to the fact, only the new files are read. If files that the cube covers are gone,
    since sales were changed, deleted or moved to other files, the cube is built from the whole fact.
    """
    base = store.manifest()
    entry, fact = base.tables.get(CUBE), base.tables[FACT]
    known = set(entry.covers) if entry and set(entry.covers) <= set(fact.paths) else set()
    new = [p for p in fact.paths if p not in known]
    if entry and not new and known == set(entry.covers):
        return stored_cube(store)
    w = warehouse_tables(store, base)
    _, rows, album = coerce_join_keys(store.read(FACT, replace(fact, paths=new)), w)
    sums = cube_from_fact(rows, {**w, "dim_album": album}).withColumn("total_amount", F.col("total_amount").cast("decimal(20,2)"))
    paths = entry.paths if known else []
    if len(paths) >= MOST_PARTS:
        sums, paths = _added_up(store.read(CUBE, entry).unionByName(sums)), []
    path = store.write_folder(CUBE, sums)
    store.publish({CUBE: TableEntry([*paths, path], sums.schema.json(), covers=fact.paths)}, base)
    return stored_cube(store)


def _added_up(sums: DataFrame) -> DataFrame:
    return sums.groupBy(*CUBE_LEVELS).agg(F.sum("total_amount").cast("decimal(20,2)").alias("total_amount"))


def stored_cube(store: TableStore) -> DataFrame:
    """One row per combination of date levels, genre, media type and artist that has sales."""
    return _added_up(store.table(CUBE))
