"""Loading the star schema: initial, incremental and full-refresh loads, and reset.

Loads are insert-only: a source row is loaded only if its natural key is not
yet in its table, and existing rows never change. Dimensions are written
before the tables that look up their keys, every table goes to a new folder,
and one manifest publish at the end makes the whole load visible at once. A
load stopped part-way publishes nothing, so rerunning it neither loses nor
repeats rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.cleanse import dedupe_stored, dedupe_tables
from ..operators.dimensions import (
    DATE_DIMENSION, DIMENSION_ORDER, DIMENSIONS, FACT, FACT_COLUMNS, KEY_OF, NATURAL_KEY_OF, PARTITION_BY, REPORT_ORDER,
    SALE_YEAR, date_rows, dimension_rows, fact_rows, warehouse_schemas,
)
from ..operators.keys import assign_surrogate_keys, new_rows_only
from ..session import saved
from ..sources.store import Manifest, TableEntry, TableStore


# Load order in waves: each table looks up keys only in tables of earlier waves.
LOAD_WAVES = [
    ["dim_artist", "dim_genre", "dim_media_type", "dim_employee", "dim_customer", "dim_date"],
    ["dim_album"],
    ["dim_track"],
    [FACT],
]


def table_rows(name: str, src: dict[str, DataFrame], raw: dict[str, DataFrame], dims: dict[str, DataFrame],
               existing: DataFrame | None = None) -> DataFrame:
    """The rows of a table that ``existing`` lacks, without surrogate keys.

    Keys already loaded leave the source first, so a small increment is not deduplicated and joined
    along with all that was loaded before. All rows of a key go or stay together.
    """
    natural_key = NATURAL_KEY_OF[name]
    if name == "dim_date":
        # Every invoice row's date counts, repeats and re-keyed rows included, not only survivors.
        rows = date_rows(raw[DATE_DIMENSION.source])
        return rows if existing is None else new_rows_only(rows, existing, natural_key)
    source = "invoice_line" if name == FACT else DIMENSIONS[name].source
    rows = src[source]
    if existing is not None:
        rows = dedupe_tables({source: new_rows_only(raw[source], existing, natural_key)})[source]
    if name == FACT:
        if existing is not None:
            # Of the other tables only what the new lines name is deduplicated and joined.
            rows = saved(rows, "new-lines")
            src = {**src, **dedupe_tables({n: raw[n].join(rows.select(k).distinct(), k, "left_semi")
                                           for n, k in (("invoice", "invoice_id"), ("track", "track_id"))})}
        return fact_rows(rows, src["invoice"], src["track"], src["store_customer"], dims)
    return dimension_rows(rows, DIMENSIONS[name], dims)


def evenly_split(rows: DataFrame, split: list[str]) -> DataFrame:
    """Rows dealt out so that a file of a split table holds one part of it, and large parts take several files.

    Spark sizes the files from the measured sizes of the parts.
    """
    return rows.hint("rebalance", *split) if split else rows


def load_tables(
    store: TableStore,
    sources: dict[str, DataFrame],
    base: Manifest | None = None,
    empty_first: bool = False,
    reseed: bool = False,
    tables: list[str] | None = None,
    parallel: int = 4,
) -> tuple[Manifest, DataFrame]:
    """Load every warehouse table from ``sources`` and publish once.

    ``empty_first`` loads into emptied tables (keeping their schemas); the key
    high-water marks carry over unless ``reseed``. Returns the published
    manifest and the rows inserted per table. ``tables`` loads only the named
    tables, which must include the dimensions they look up. Up to
    ``parallel`` independent tables are loaded at the same time.
    """
    spark = store.spark
    base = base or store.manifest()
    wanted = [n for n in DIMENSION_ORDER + [FACT] if tables is None or n in tables]
    if not empty_first and any(e.paths for e in base.tables.values()):
        src = dedupe_tables(sources)  # most of these rows leave before they are deduplicated
    else:
        needed = {DIMENSIONS[n].source for n in wanted if n in DIMENSIONS} | ({"invoice_line", "invoice", "track", "store_customer"} if FACT in wanted else set())
        src = dedupe_stored({n: df for n, df in sources.items() if n in needed})
    current: dict[str, DataFrame] = {}
    changes: dict[str, TableEntry] = {}
    inserted: list[tuple[str, int]] = []

    def load_one(name: str) -> tuple[str, DataFrame, TableEntry, int]:
        prior = base.tables.get(name)
        high_water = 0 if (reseed or prior is None) else prior.last_key
        keep_paths = [] if (empty_first or prior is None) else prior.paths
        existing = store.read(name, prior) if keep_paths else None
        rows = table_rows(name, src, sources, current, existing)
        keyed = assign_surrogate_keys(rows, NATURAL_KEY_OF[name], KEY_OF[name], high_water)
        frame = keyed.frame.select(*FACT_COLUMNS, SALE_YEAR) if name == FACT else keyed.frame
        split = PARTITION_BY.get(name, [])
        # Keyed rows lie in few large partitions, so each can write its parts of a split table as they are.
        path = store.write_folder(name, frame, split)
        entry = TableEntry(keep_paths + [path], frame.schema.json(), high_water + keyed.count, split)
        return name, store.read(name, entry), entry, keyed.count

    # Tables in one wave look up only tables of earlier waves, so their Spark
    # jobs are independent and are submitted side by side.
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for wave in LOAD_WAVES:
            names = [n for n in wave if n in wanted]
            for name, table, entry, n in pool.map(load_one, names):
                current[name] = table
                changes[name] = entry
                inserted.append((name, n))
    manifest = store.publish(changes, base)
    order = {n: i for i, n in enumerate(REPORT_ORDER)}
    report = spark.createDataFrame(sorted(inserted, key=lambda r: order[r[0]]),
                                   "table_name string, inserted bigint")
    return manifest, report


def create_warehouse(store: TableStore) -> list[str]:
    """Create the empty warehouse tables with their declared schemas; existing tables are kept."""
    return store.create_tables(warehouse_schemas(), PARTITION_BY)


def warehouse_tables(store: TableStore, manifest: Manifest | None = None) -> dict[str, DataFrame]:
    m = manifest or store.manifest()
    return {n: store.table(n, m) for n in DIMENSION_ORDER + [FACT] if n in m.tables}


def initial_load(store: TableStore, sources: dict[str, DataFrame]) -> DataFrame:
    """Build the whole warehouse into an empty store; keys start at 1. Returns rows per table."""
    if store.manifest().tables:
        raise ValueError(f"the warehouse at {store.root} is not empty")
    _, report = load_tables(store, sources, Manifest())
    return report.select("table_name", F.col("inserted").alias("row_count"))


def incremental_load(store: TableStore, sources: dict[str, DataFrame]) -> DataFrame:
    """Insert only rows whose natural key the warehouse lacks; returns rows inserted per table."""
    _, report = load_tables(store, sources)
    return report


def reset_warehouse(store: TableStore, reseed: bool = False) -> DataFrame:
    """Empty the fact, then the eight dimensions, keeping schemas and key high-water marks."""
    base = store.manifest()
    fact = base.tables[FACT]
    base = store.publish({FACT: replace(fact, paths=[], last_key=0 if reseed else fact.last_key)}, base)
    dims = {n: replace(e, paths=[], last_key=0 if reseed else e.last_key) for n, e in base.tables.items() if n != FACT}
    base = store.publish(dims, base)
    return key_report(store, base, with_last_key=True)


def full_refresh(store: TableStore, sources: dict[str, DataFrame], reseed: bool = False) -> DataFrame:
    """Empty and reload every table, publishing only when the whole load completes.

    Until then readers keep seeing the previous warehouse; if the source fails
    part-way it stays readable and unchanged.
    """
    manifest, _ = load_tables(store, sources, store.manifest(), empty_first=True, reseed=reseed)
    return key_report(store, manifest)


def key_report(store: TableStore, manifest: Manifest, with_last_key: bool = False) -> DataFrame:
    """Rows per table with the range of its surrogate key (or the last key issued)."""
    spark = store.spark
    frames = []
    for name in REPORT_ORDER:
        df = store.table(name, manifest)
        key = KEY_OF[name]
        aggs = [F.count(F.lit(1)).cast("bigint").alias("row_count")]
        if with_last_key:
            aggs.append(F.lit(manifest.tables[name].last_key).cast("bigint").alias("last_key"))
        else:
            aggs += [F.min(key).cast("bigint").alias("min_key"), F.max(key).cast("bigint").alias("max_key")]
        frames.append(df.agg(*aggs).select(F.lit(name).alias("table_name"), "*"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def row_count_report(store: TableStore, manifest: Manifest | None = None) -> DataFrame:
    m = manifest or store.manifest()
    return key_report(store, m).select("table_name", "row_count")
