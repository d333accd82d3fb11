"""Load invoice lines into the published sales fact continuously, surviving restarts.

Lines are read as a stream in any order and batching. Each micro-batch keeps, per invoice line id, the row that
the batch load would keep (the smallest by the other columns), resolves those lines against the dimensions and
publishes them as further files of the fact, so reports see them at once. The lines themselves are stored beside
the fact and published with it. Later batches look up there which of their lines came before, so no executor
holds all earlier lines in memory. The manifest names the batch together with its files: a batch that is run again after a
stop finds itself there and adds nothing, and one that stopped before publishing left nothing behind that
readers see.

A line that comes again in another version, and should be kept instead of the first, is rare. Only then
are the years that hold the earlier version written anew without it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..model import INVOICE_LINE
from ..operators.cleanse import dedupe_by_key, dedupe_stored
from ..operators.dimensions import FACT, FACT_COLUMNS, PARTITION_BY, SALE_YEAR, fact_rows
from ..operators.keys import assign_surrogate_keys
from ..plans.warehouse import warehouse_tables
from ..session import saved
from ..sources.store import Manifest, TableEntry, TableStore

_KEY = "invoice_line_id"
_LINE_VALUES = [c for c in INVOICE_LINE.column_names if c != _KEY]


def lines_table(stream: str) -> str:
    """The table that holds the lines a stream has loaded; of a line in several versions the smallest counts."""
    return f"{stream}_loaded"


def _came_before(store: TableStore, stream: str, base: Manifest, lines: DataFrame) -> DataFrame | None:
    """Ids of the lines that earlier batches hold too, and whether the row given now is the one to keep."""
    entry = base.tables.get(lines_table(stream))
    if entry is None or not entry.paths:
        return None
    earlier = dedupe_by_key(store.read(lines_table(stream), entry).join(lines.select(_KEY), _KEY, "left_semi"), [_KEY])
    kept = earlier.select(_KEY, F.struct(*_LINE_VALUES).alias("_kept"))
    return saved(lines.join(kept, _KEY).select(_KEY, (F.struct(*_LINE_VALUES) < F.col("_kept")).alias("better")), "came-before")


def add_batch(store: TableStore, stream: str, batch_id: int, arrived: DataFrame, sides: dict[str, DataFrame]) -> None:
    """Publish the lines of one micro-batch in the fact, once, however often it is run."""
    base = store.manifest()
    if base.applied.get(stream, -1) >= batch_id:
        return
    lines = dedupe_stored({INVOICE_LINE.name: arrived.where(F.col(_KEY).isNotNull())})[INVOICE_LINE.name]
    before = _came_before(store, stream, base, lines)
    if before is not None:
        lines = lines.join(before.where("not better"), _KEY, "left_anti")
    table, loaded = lines_table(stream), base.tables.get(lines_table(stream))
    path = store.write_folder(table, lines)
    added = TableEntry([path], INVOICE_LINE.schema.json())
    entry = base.tables[FACT]
    rows = fact_rows(store.read(table, added), sides["invoice"], sides["track"], sides["store_customer"], warehouse_tables(store, base))
    keyed = assign_surrogate_keys(rows, _KEY, "sales_key", entry.last_key)
    columns, split, paths = [*FACT_COLUMNS, SALE_YEAR], PARTITION_BY[FACT], entry.paths
    frame = keyed.frame.select(*columns)
    again = before.where("better").select(_KEY) if before is not None else None
    if again is not None and again.limit(1).count():
        fact = store.read(FACT, entry)
        years = {r[0] for r in fact.join(again, _KEY, "left_semi").select(SALE_YEAR).distinct().collect()}
        rest = fact.where(F.coalesce(SALE_YEAR, F.lit(0)).isin([y or 0 for y in years])).join(again, _KEY, "left_anti")
        paths, frame = store.other_parts(FACT, entry, years), frame.unionByName(rest.select(*columns))
    written = store.write_folder(FACT, frame, split)
    store.publish({FACT: TableEntry([*paths, written], entry.schema, entry.last_key + keyed.count, split),
                   table: TableEntry([*(loaded.paths if loaded else []), path], added.schema)}, base, {stream: batch_id})


def start_fact_stream(
    store: TableStore, lines_path: str, sides: dict[str, DataFrame], stream: str = "invoice_lines",
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream from the Parquet files at ``lines_path`` into the fact of ``store``.

    The store holds the loaded dimensions. ``sides`` are the tables ``invoice``, ``track`` and
    ``store_customer``, each with one row per key. With ``available_now`` the query processes what has
    arrived and stops.
    """
    reader = store.spark.readStream.schema(INVOICE_LINE.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = (
        reader.parquet(lines_path).writeStream
        .option("checkpointLocation", f"{store.root}/_streams/{stream}")
        .foreachBatch(lambda batch, batch_id: add_batch(store, stream, batch_id, batch, sides))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
