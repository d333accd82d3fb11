"""Runnable jobs over a folder of source extracts, one per warehouse task.

Each job takes a session and the folder holding the raw extracts (one Parquet
file per source table), reads the tables it needs with their declared
schemas, runs the operators and returns a DataFrame. Tables a job must write
go to a fresh folder under the session's ``spark.checkpoint.dir``.

The warehouse that the report and OLAP jobs query is built once per session
and source folder, then read from its written tables, as a nightly build
followed by daytime queries would be.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import model
from ..functions.text import normalize_email as normalize_email_expr
from ..functions.text import title_case as title_case_expr
from ..functions.text import truncate_to_width as truncate_expr
from ..operators import cleanse, generate, olap, quality, reports, reshape, staging
from ..operators.dimensions import DIMENSION_ORDER, DIMENSIONS, FACT_COLUMNS
from ..operators.dimensions import extract_sales as extract_sales_rows
from ..operators.keys import lookup_keys as lookup_keys_op
from ..operators.keys import surrogate_keys as surrogate_keys_op
from ..session import checkpoint_root, new_work_dir
from ..sources import csv as csv_io
from ..sources import fs
from ..sources.store import TableEntry, TableStore
from ..sources.tables import read_table, read_tables, row_counts
from ..streaming.fact_stream import start_fact_stream
from . import buyers
from . import warehouse as wh

ALL = list(model.SOURCE_TABLES)


def _tables(spark: SparkSession, source_dir: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    return read_tables(spark, source_dir, names or ALL)


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_work_dir(spark, label))


def _write_all(store: TableStore, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write every table to new folders, then publish them together."""
    base = store.manifest()
    changes = {}
    for name, df in tables.items():
        path = store.write_folder(name, df)
        changes[name] = TableEntry([path], df.schema.json(), 0)
    m = store.publish(changes, base)
    return {n: store.table(n, m) for n in tables}


# ---------------------------------------------------------------- sources and sinks

def read_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the eleven raw extracts with their declared schemas and count rows per table."""
    return row_counts(_tables(spark, source_dir))


def sample_rows(spark: SparkSession, source_dir: str, table: str = "invoice_line", n: int = 5) -> DataFrame:
    """The first n rows of a table ordered by all its columns, NULLs first; a repeatable quick look."""
    return quality.sample_rows(read_table(spark, source_dir, table), n)


def warehouse_reset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse, then empty it children first, keeping schemas and last keys."""
    store = _store(spark, "reset")
    wh.initial_load(store, _tables(spark, source_dir, model.LOADED_TABLES))
    return wh.reset_warehouse(store)


def full_refresh(spark: SparkSession, source_dir: str, reseed: bool = False) -> DataFrame:
    """Build the warehouse, then empty and reload it, publishing the new tables at the end."""
    store = _store(spark, "refresh")
    sources = _tables(spark, source_dir, model.LOADED_TABLES)
    wh.initial_load(store, sources)
    return wh.full_refresh(store, sources, reseed=reseed)


def export_fact_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the whole sales fact as CSV with a header line, then read it back typed."""
    fact = fact_sales(spark, source_dir)
    path = new_work_dir(spark, "fact-csv")
    csv_io.write_csv(fact, path, order_by=["sales_key"])
    return csv_io.read_csv(spark, path, fact.schema)


def export_cube_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the pivoted cube as CSV, one line per populated cell."""
    session = cube_session(spark, source_dir)
    path = new_work_dir(spark, "cube-csv")
    csv_io.write_cube_csv(session.cube, path)
    return csv_io.read_csv(spark, path)


# ---------------------------------------------------------------- audit and verification

def profile_tables(spark: SparkSession, source_dir: str, prefix: str = "") -> DataFrame:
    """Each declared column of the source tables whose name starts with ``prefix``.

    Type, declared width, nullability, key role, parent and the table's row count.
    """
    return quality.profile_tables(_tables(spark, source_dir), prefix=prefix)


def audit_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every key and required column of the source tables, zeros included."""
    return quality.audit_nulls(_tables(spark, source_dir))


def audit_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every key value held by two or more rows of a source table, with its number of rows."""
    return quality.audit_duplicate_keys(_tables(spark, source_dir))


def audit_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan counts for each of the eleven references, the manager self-reference included."""
    return quality.audit_foreign_keys(_tables(spark, source_dir))


def audit_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of prices, quantities, totals, durations and sizes below zero."""
    return quality.audit_negatives(_tables(spark, source_dir, ["invoice_line", "invoice", "track"]))


def audit_future_dates(spark: SparkSession, source_dir: str, as_of: str = model.DEFAULT_AS_OF) -> DataFrame:
    """Counts of invoice, birth and hire dates later than the audit time."""
    return quality.audit_future_dates(_tables(spark, source_dir, ["invoice", "employee"]), as_of)


def audit_redundant_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of rows equal in every non-key column, and the rows in them, per table."""
    return quality.audit_redundant_rows(_tables(spark, source_dir, [n for n in ALL if n != "playlist_track"]))


def source_audit_report(spark: SparkSession, source_dir: str, as_of: str = model.DEFAULT_AS_OF) -> DataFrame:
    """All non-zero audit findings over the raw tables, written as a findings table."""
    findings = quality.audit_report(_tables(spark, source_dir), as_of)
    return _write_all(_store(spark, "audit"), {"audit_findings": findings})["audit_findings"]


def verify_required(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of album, customer, employee and track that still miss a required value."""
    return quality.verify_required(_tables(spark, source_dir, ["album", "store_customer", "employee", "track"]))


def verify_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows that break any of their table's references, each once."""
    return quality.verify_orphans(_tables(spark, source_dir))


def verify_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer, employee and track rows whose checked name starts or ends with a space."""
    return quality.verify_whitespace(_tables(spark, source_dir, ["store_customer", "employee", "track"]))


def verify_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Track, invoice and invoice line rows that break a range rule."""
    return quality.verify_ranges(_tables(spark, source_dir, ["track", "invoice", "invoice_line"]))


def verify_standard_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct non-standard spellings of the USA and UK among customer countries."""
    return quality.verify_standard_values(read_table(spark, source_dir, "store_customer"))


def cleanse_verification(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 28 post-cleansing check counts over the given tables, zeros included."""
    return quality.cleanse_verification(_tables(spark, source_dir))


# ---------------------------------------------------------------- cleansing and repair

def dedupe_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate all eleven tables by key; returns the invoice lines."""
    out = _write_all(_store(spark, "dedupe"), cleanse.dedupe_stored(_tables(spark, source_dir)))
    return out["invoice_line"]


def fill_required(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill required text in album, customer, employee and track; returns the customers."""
    t = _tables(spark, source_dir, list(model.FILL_TEXT))
    filled = {n: cleanse.fill_required(t[n], cols) for n, cols in model.FILL_TEXT.items()}
    return _write_all(_store(spark, "fill"), filled)["store_customer"]


def drop_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delete orphans parents first over ten references; returns rows kept per table."""
    cleaned = _write_all(_store(spark, "orphans"), cleanse.drop_orphans(_tables(spark, source_dir)))
    return row_counts({n: cleaned[n] for n in model.PARENTS_FIRST}).withColumnRenamed("row_count", "rows_kept")


def trim_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strip spaces from the names, contacts and titles of customers, employees and tracks; returns the tracks."""
    t = _tables(spark, source_dir, list(model.TRIM_COLUMNS))
    trimmed = {n: cleanse.trim_strings(t[n], cols) for n, cols in model.TRIM_COLUMNS.items()}
    return _write_all(_store(spark, "trim"), trimmed)["track"]


def drop_out_of_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delete out-of-range tracks, invoices and invoice lines, keeping NULLs; returns the lines."""
    t = _tables(spark, source_dir, ["track", "invoice", "invoice_line"])
    kept = {n: cleanse.drop_out_of_range(df, cleanse.rules_for(n)) for n, df in t.items()}
    return _write_all(_store(spark, "ranges"), kept)["invoice_line"]


def standardize_countries(spark: SparkSession, source_dir: str, collation: str = "exact") -> DataFrame:
    """Customers with the USA and UK spellings mapped to one standard value each."""
    return cleanse.standardize_countries(read_table(spark, source_dir, "store_customer"), collation)


def merge_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge records entered twice in artist, genre, media type and playlist; returns the id map."""
    t = cleanse.dedupe_stored(_tables(spark, source_dir, model.MERGE_TABLES))
    kept, maps = {}, []
    for n in model.MERGE_TABLES:
        kept[n], m = cleanse.merge_duplicates(t[n], n, model.SOURCE_TABLES[n].key[0])
        maps.append(m)
    out = _write_all(_store(spark, "merge"), {**kept, "id_map": _union(maps)})
    return out["id_map"]


def repoint_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite references to merged ids; returns the distinct playlist-track pairs."""
    t = cleanse.dedupe_stored(_tables(spark, source_dir, model.MERGE_TABLES + ["album", "track", "playlist_track"]))
    maps = {n: cleanse.merge_duplicates(t[n], n, model.SOURCE_TABLES[n].key[0])[1] for n in model.MERGE_TABLES}
    out = {}
    for child, column, parent in cleanse.REPOINTED:
        out[child] = cleanse.repoint_foreign_keys(out.get(child, t[child]), column, maps[parent])
    out["playlist_track"] = out["playlist_track"].distinct()
    return _write_all(_store(spark, "repoint"), out)["playlist_track"]


def clamp_future_dates(spark: SparkSession, source_dir: str, as_of: str = model.DEFAULT_AS_OF) -> DataFrame:
    """Invoice ids with their dates, those after the run time set to it."""
    inv = read_table(spark, source_dir, "invoice")
    return cleanse.clamp_future_dates(inv, "invoice_date", as_of).select("invoice_id", "invoice_date")


def _cleanse_written(store: TableStore, raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Cleanse, writing each table as soon as it is final; publish all together at the end."""
    entries: dict[str, TableEntry] = {}

    def finish(name: str, df: DataFrame) -> DataFrame:
        path = store.write_folder(name, df)
        entries[name] = TableEntry([path], df.schema.json(), 0)
        return store.spark.read.schema(df.schema).parquet(path)

    base = store.manifest()
    cleaned = cleanse.cleanse_tables(raw, finish=finish)
    manifest = store.publish(entries, base)
    return {n: store.table(n, manifest) for n in cleaned}


def source_cleanse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleanse all eleven tables by the fixed rule chain; rows read and kept per table."""
    raw = _tables(spark, source_dir)
    cleaned = _cleanse_written(_store(spark, "cleanse"), raw)
    rows_in = row_counts(raw).withColumnRenamed("row_count", "rows_in")
    rows_out = row_counts(cleaned).withColumnRenamed("row_count", "rows_out")
    return rows_in.join(rows_out, "table_name")


def source_repair(spark: SparkSession, source_dir: str, as_of: str = model.DEFAULT_AS_OF) -> DataFrame:
    """Merge duplicates, repoint references, clamp dates; writes the repaired tables, returns the id map."""
    names = model.MERGE_TABLES + ["album", "track", "playlist_track", "invoice"]
    repaired, id_map = cleanse.repair_tables(cleanse.dedupe_stored(_tables(spark, source_dir, names)), as_of)
    return _write_all(_store(spark, "repair"), {**repaired, "id_map": id_map})["id_map"]


# ---------------------------------------------------------------- text standardisation and staging

def title_case(spark: SparkSession, source_dir: str) -> DataFrame:
    """Artist names as given and title-cased as staging does."""
    a = read_table(spark, source_dir, "artist")
    return a.select("artist_id", "name", title_case_expr("name").alias("titled"))


def normalize_email(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer e-mails as given and normalised (trimmed lower case, or NULL when not an address)."""
    c = read_table(spark, source_dir, "store_customer")
    return c.select("customer_id", "email", normalize_email_expr("email").alias("normalized"))


def truncate_to_width(spark: SparkSession, source_dir: str) -> DataFrame:
    """Track names and composers cut to their declared widths."""
    t = read_table(spark, source_dir, "track")
    spec = model.TRACK
    return t.select("track_id", truncate_expr("name", spec.column("name").width).alias("name"),
                    truncate_expr("composer", spec.column("composer").width).alias("composer"))


def staging_area(spark: SparkSession, root: str | None = None) -> TableStore:
    """The staging tables under ``root``, or else those in the shared checkpoint folder."""
    return TableStore(spark, root or f"{checkpoint_root(spark).rstrip('/')}/starforge/staging")


def stage_tables(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Replace the nine staging tables; rows per staging table under its source name.

    The tables of the run before stay readable for those still reading them, and go with the next run.
    """
    store = staging_area(spark, root)
    staged = staging.stage_tables(_tables(spark, source_dir, model.LOADED_TABLES))
    written = _write_all(store, {f"stg_{n}": df for n, df in staged.items()})
    store.keep_versions(2)
    return row_counts({n[len("stg_"):]: df for n, df in written.items()})


def staged_customer(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The customer staging table, replaced as stg_store_customer."""
    return _staged_one(spark, source_dir, "store_customer", root)


def staged_employee(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The employee staging table, replaced as stg_employee."""
    return _staged_one(spark, source_dir, "employee", root)


def staged_track(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The track staging table, replaced as stg_track."""
    return _staged_one(spark, source_dir, "track", root)


def staged_invoice(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The invoice staging table, replaced as stg_invoice."""
    return _staged_one(spark, source_dir, "invoice", root)


def _staged_one(spark: SparkSession, source_dir: str, name: str, root: str | None) -> DataFrame:
    t = read_table(spark, source_dir, name)
    df = staging.stage_table(t, model.STAGE_TITLE[name], model.STAGE_EMAIL.get(name, []))
    return staging_area(spark, root).replace(f"stg_{name}", df)


# ---------------------------------------------------------------- warehouse

_BUILT: dict[tuple, str] = {}


def warehouse(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The tables of the warehouse initial_load builds from ``source_dir``."""
    return wh.warehouse_tables(_built(spark, source_dir))


def _built(spark: SparkSession, source_dir: str) -> TableStore:
    """The warehouse of ``source_dir``, built once per session and state of the extracts."""
    state = tuple(fs.state(spark, f"{source_dir.rstrip('/')}/{n}.parquet") for n in model.LOADED_TABLES)
    key = (spark.sparkContext.applicationId, source_dir, state)
    root = _BUILT.get(key)
    store = TableStore(spark, root) if root else None
    if store is None or not store.manifest().tables:
        store = _store(spark, "warehouse")
        wh.initial_load(store, _tables(spark, source_dir, model.LOADED_TABLES))
        _BUILT[key] = store.root
    return store


def initial_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the whole star schema into an empty warehouse; rows per table."""
    store = _store(spark, "initial")
    return wh.initial_load(store, _tables(spark, source_dir, model.LOADED_TABLES))


def _dimension(spark: SparkSession, source_dir: str, name: str, needs: list[str]) -> DataFrame:
    store = _store(spark, name)
    sources = _tables(spark, source_dir, sorted({DIMENSIONS[n].source for n in needs if n in DIMENSIONS}
                                                 | ({"invoice"} if "dim_date" in needs else set())))
    manifest, _ = wh.load_tables(store, sources, tables=needs)
    return store.table(name, manifest)


def dim_artist(spark: SparkSession, source_dir: str) -> DataFrame:
    """The artist dimension, written on its own."""
    return _dimension(spark, source_dir, "dim_artist", ["dim_artist"])


def dim_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """The genre dimension, written on its own."""
    return _dimension(spark, source_dir, "dim_genre", ["dim_genre"])


def dim_media_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """The media type dimension, written on its own."""
    return _dimension(spark, source_dir, "dim_media_type", ["dim_media_type"])


def dim_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """The employee dimension (names, title, manager id, hire date), written on its own."""
    return _dimension(spark, source_dir, "dim_employee", ["dim_employee"])


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension (names, company, postal address), written on its own."""
    return _dimension(spark, source_dir, "dim_customer", ["dim_customer"])


def dim_album(spark: SparkSession, source_dir: str) -> DataFrame:
    """The album dimension, written after the artist dimension it looks up."""
    return _dimension(spark, source_dir, "dim_album", ["dim_artist", "dim_album"])


def dim_track(spark: SparkSession, source_dir: str) -> DataFrame:
    """The track dimension, written after the album, media type and genre dimensions."""
    return _dimension(spark, source_dir, "dim_track",
                      ["dim_artist", "dim_genre", "dim_media_type", "dim_album", "dim_track"])


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The date dimension: one row per calendar date holding an invoice."""
    return _dimension(spark, source_dir, "dim_date", ["dim_date"])


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact of the warehouse built from the extracts."""
    return warehouse(spark, source_dir)["fact_sales"].select(*FACT_COLUMNS)


def extract_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellable invoice lines joined to their invoice, track and customer."""
    t = cleanse.dedupe_stored(_tables(spark, source_dir, ["invoice_line", "invoice", "track", "store_customer"]))
    return extract_sales_rows(t["invoice_line"], t["invoice"], t["track"], t["store_customer"])


def lookup_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every track row with the surrogate keys of its album, media type and genre."""
    w = warehouse(spark, source_dir)
    t = read_table(spark, source_dir, "track").select("track_id", "album_id", "media_type_id", "genre_id")
    t = lookup_keys_op(t, w["dim_album"], "album_id", "album_id", "album_key")
    t = lookup_keys_op(t, w["dim_media_type"], "media_type_id", "media_type_id", "media_type_key")
    t = lookup_keys_op(t, w["dim_genre"], "genre_id", "genre_id", "genre_key")
    return t.select("track_id", "album_key", "media_type_key", "genre_key")


def surrogate_keys(spark: SparkSession, source_dir: str, high_water: int = 0) -> DataFrame:
    """Dense surrogate keys for the distinct customer ids, after the given high-water mark."""
    c = read_table(spark, source_dir, "store_customer")
    return surrogate_keys_op(c, "customer_id", "customer_key", high_water)


def normalize_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Move city, state and country of the customer dimension into a location table."""
    dim = dim_customer(spark, source_dir)
    table, rewritten = reshape.normalize_dimension(dim, ["city", "state", "country"], "location_id")
    out = _write_all(_store(spark, "normalize"), {"dim_location": table, "dim_customer": rewritten})
    return out["dim_location"]


def denormalize_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join the album and artist dimensions into one album_artist table."""
    store = _store(spark, "denorm-src")
    manifest, _ = wh.load_tables(store, _tables(spark, source_dir, ["artist", "album"]),
                                 tables=["dim_artist", "dim_album"])
    joined = reshape.denormalize_dimensions(
        [store.table("dim_album", manifest), store.table("dim_artist", manifest)], ["artist_key"])
    return _write_all(_store(spark, "denormalize"), {"album_artist": joined})["album_artist"]


# ---------------------------------------------------------------- reports

def spending_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct buyers, total spent and average line amount per customer country."""
    w = warehouse(spark, source_dir)
    return reports.spending_by_region(w["fact_sales"], w["dim_customer"])


def customer_share_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each country's percentage of all buying customers."""
    w = warehouse(spark, source_dir)
    return reports.customer_share_by_region(reports.spending_by_region(w["fact_sales"], w["dim_customer"]))


def approx_customers_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers per country from the stored daily summaries."""
    return buyers.customers_by_region(buyers.refresh_buyers(_built(spark, source_dir)))


def active_customers(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    """Estimated buyers per country in the days up to each date, from the stored daily summaries."""
    store = _built(spark, source_dir)
    return buyers.active_customers(buyers.refresh_buyers(store), store.table("dim_date"), days)


def track_sales(spark: SparkSession, source_dir: str, year: int = 2023) -> DataFrame:
    """Quantity sold and revenue per track name in one year."""
    w = warehouse(spark, source_dir)
    return reports.track_sales(w["fact_sales"], w["dim_track"], w["dim_date"], year)


def top_tracks(spark: SparkSession, source_dir: str, year: int = 2023, k: int = 20) -> DataFrame:
    """The k best-selling track names of a year by revenue."""
    w = warehouse(spark, source_dir)
    return reports.top_tracks(w["fact_sales"], w["dim_track"], w["dim_date"], year, k)


def album_sales(spark: SparkSession, source_dir: str, year: int = 2023) -> DataFrame:
    """Quantity sold and revenue per album title in one year."""
    w = warehouse(spark, source_dir)
    return reports.album_sales(w["fact_sales"], w["dim_album"], w["dim_date"], year)


def artist_sales(spark: SparkSession, source_dir: str, start_date: str = "2023-01-01",
                 end_date: str = "2023-12-31") -> DataFrame:
    """Quantity sold and revenue per artist over an inclusive date range."""
    w = warehouse(spark, source_dir)
    return reports.artist_sales(w["fact_sales"], w["dim_album"], w["dim_artist"], w["dim_date"],
                                start_date, end_date)


def employee_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, lines and distinct buyers per support employee."""
    w = warehouse(spark, source_dir)
    return reports.employee_sales(w["fact_sales"], w["dim_employee"])


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, quantity and lines per calendar month."""
    w = warehouse(spark, source_dir)
    return reports.monthly_revenue(w["fact_sales"], w["dim_date"])


# ---------------------------------------------------------------- OLAP

def olap_query(spark: SparkSession, source_dir: str, query: olap.OLAPQuery | None = None) -> DataFrame:
    """An ad-hoc query; by default total sales per media type in 2023 and 2024."""
    query = query or olap.OLAPQuery(
        select=["media_type_key", "SUM(total_amount) AS total_sales"],
        group_by=["media_type_key"],
        filters=["quantity >= 1", "year(date) = 2023 OR year(date) = 2024"],
    )
    w = warehouse(spark, source_dir)
    return olap.olap_query(w["fact_sales"], w, query)


def sales_by_album_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preset ad-hoc query: total sales and rows per album key."""
    w = warehouse(spark, source_dir)
    return olap.olap_query(w["fact_sales"], w, olap.SALES_BY_ALBUM_KEY)


def sales_by_genre_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preset ad-hoc query: total sales and rows per genre key."""
    w = warehouse(spark, source_dir)
    return olap.olap_query(w["fact_sales"], w, olap.SALES_BY_GENRE_KEY)


def sales_in_quarter(spark: SparkSession, source_dir: str, year: int = 2023, quarter: int = 1) -> DataFrame:
    """Preset ad-hoc query: total sales and rows per date of one quarter of one year."""
    w = warehouse(spark, source_dir)
    return olap.olap_query(w["fact_sales"], w, olap.sales_in_quarter_query(year, quarter))


def coerce_join_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cube's key check: rows read, dropped for a missing album key and kept, per table."""
    w = warehouse(spark, source_dir)
    report, _, _ = olap.coerce_join_keys(w["fact_sales"], w)
    return report


def _kept(w: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The warehouse with fact and album rows that the key check keeps."""
    _, fact, album = olap.coerce_join_keys(w["fact_sales"], w)
    return {**w, "fact_sales": fact, "dim_album": album}


def _view(w: dict[str, DataFrame], attributes: list[str] | None = None) -> DataFrame:
    """The star view, or only the attributes a query needs (fewer dimension joins)."""
    k = _kept(w)
    if attributes is None:
        return olap.star_view(k["fact_sales"], k)
    return olap.wide_view(k["fact_sales"], k, attributes)


def star_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fact row with the attributes of all eight dimensions."""
    return _view(warehouse(spark, source_dir))


def pivot_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """The long sales cube: amount per populated date-level and genre, media type, artist cell."""
    k = _kept(warehouse(spark, source_dir))
    return olap.cube_from_fact(k["fact_sales"], k)


def olap_slice(spark: SparkSession, source_dir: str, year: int = 2023, genre: str = "Rock") -> DataFrame:
    """Total per day of one year for one genre, 0 on days that sold only other genres."""
    k = _kept(warehouse(spark, source_dir))
    view = olap.wide_view(k["fact_sales"], k, olap.CUBE_LEVELS)
    return olap.olap_slice(olap.cube_from_fact(k["fact_sales"], k), year, genre, view)


def olap_dice(spark: SparkSession, source_dir: str, genres: tuple[str, ...] = ("Rock", "Jazz"),
              year: int = 2023, quarters: tuple[int, ...] = (1, 2)) -> DataFrame:
    """Total per genre and quarter for chosen genres, one year and chosen quarters."""
    view = _view(warehouse(spark, source_dir), ["genre_name", "year", "quarter"])
    return olap.olap_dice(view, list(genres), year, list(quarters))


def olap_drill_down(spark: SparkSession, source_dir: str, genre: str = "Rock", year: int = 2023) -> DataFrame:
    """Total per month of one year for one genre."""
    view = _view(warehouse(spark, source_dir), ["genre_name", "year", "month"])
    return olap.olap_drill_down(view, genre, year)


def olap_roll_up(spark: SparkSession, source_dir: str, year: int = 2023) -> DataFrame:
    """Total per quarter of one year over all genres."""
    return olap.olap_roll_up(_view(warehouse(spark, source_dir), ["year", "quarter"]), year)


@dataclass
class CubeSession:
    key_report: DataFrame
    view: DataFrame
    cube: DataFrame
    tables: dict[str, DataFrame]
    csv_path: str | None = None
    slice: DataFrame | None = None
    dice: DataFrame | None = None
    drill_down: DataFrame | None = None
    roll_up: DataFrame | None = None


def cube_session(spark: SparkSession, source_dir: str) -> CubeSession:
    """Check keys, then build the wide view and the long cube (written once, reused below)."""
    w = warehouse(spark, source_dir)
    report, fact, album = olap.coerce_join_keys(w["fact_sales"], w)
    kept = {**w, "fact_sales": fact, "dim_album": album}
    view = olap.star_view(fact, kept)
    store = _store(spark, "cube")
    written = _write_all(store, {"cube": olap.cube_from_fact(fact, kept), "key_report": report})
    return CubeSession(written["key_report"], view, written["cube"], kept)


def run_cube_session(spark: SparkSession, source_dir: str) -> CubeSession:
    """Keys checked, cube built and exported, then slice, dice, drill-down and roll-up, all returned."""
    s = cube_session(spark, source_dir)
    s.csv_path = new_work_dir(spark, "cube-export")
    csv_io.write_cube_csv(s.cube, s.csv_path)
    s.slice = olap.olap_slice(s.cube)
    fact = s.tables["fact_sales"]
    s.dice = olap.olap_dice(olap.wide_view(fact, s.tables, ["genre_name", "year", "quarter"]))
    s.drill_down = olap.olap_drill_down(olap.wide_view(fact, s.tables, ["genre_name", "year", "month"]))
    s.roll_up = olap.olap_roll_up(olap.wide_view(fact, s.tables, ["year", "quarter"]))
    results = _write_all(_store(spark, "cube-ops"), {
        "slice": s.slice, "dice": s.dice, "drill_down": s.drill_down, "roll_up": s.roll_up})
    s.slice, s.dice, s.drill_down, s.roll_up = (results[n] for n in ("slice", "dice", "drill_down", "roll_up"))
    return s


def cube_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cube of a whole cube session; ``run_cube_session`` gives its other results too."""
    return run_cube_session(spark, source_dir).cube


def cube_session_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Slice, dice, drill-down and roll-up of one cube session in one table."""
    s = run_cube_session(spark, source_dir)

    def rows(operation: str, df: DataFrame, genre: str | None = None) -> DataFrame:
        def level(c: str) -> Column:
            return F.col(c).cast("int") if c in df.columns else F.lit(None).cast("int")

        name = F.col("genre_name") if "genre_name" in df.columns else F.lit(genre).cast("string")
        return df.select(F.lit(operation).alias("operation"), name.alias("genre_name"),
                         *[level(c).alias(c) for c in ("quarter", "month", "day")],
                         F.col("total_amount").cast("decimal(20,2)").alias("total_amount"))

    return _union([rows("slice", s.slice, "Rock"), rows("dice", s.dice), rows("drill_down", s.drill_down, "Rock"),
                   rows("roll_up", s.roll_up)])


def genre_share_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each genre's revenue in a year and its share of that year's revenue, in percent."""
    w = warehouse(spark, source_dir)
    return reports.genre_share_by_year(w["fact_sales"], w["dim_genre"], w["dim_date"])


def stream_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the invoice lines into the fact of a warehouse whose dimensions were loaded in batch."""
    sources = _tables(spark, source_dir, model.LOADED_TABLES)
    store = _store(spark, "stream")
    wh.load_tables(store, sources, tables=DIMENSION_ORDER)
    wh.create_warehouse(store)
    sides = _write_all(_store(spark, "stream-sides"),
                       cleanse.dedupe_stored({n: sources[n] for n in ("invoice", "track", "store_customer")}))
    # A file stream reads a folder or a glob; the brace pattern names exactly the one extract.
    start_fact_stream(store, f"{source_dir.rstrip('/')}/{{invoice_line.parquet}}", sides).awaitTermination()
    return store.table("fact_sales").select(*FACT_COLUMNS)


# ---------------------------------------------------------------- end to end

def nightly_warehouse_build(spark: SparkSession, source_dir: str, as_of: str = model.DEFAULT_AS_OF,
                            root: str | None = None, keep: int = 2) -> DataFrame:
    """Read, audit, cleanse, repair, stage and load; rows held per warehouse table.

    With ``root`` the staging tables and the warehouse lie under that folder, and every night's run
    replaces them there; ``published_warehouse`` opens the result. Without it the run has its own folder.
    The warehouses of the last ``keep`` nights stay readable.
    """
    return build_warehouse(spark, _tables(spark, source_dir), root or new_work_dir(spark, "nightly"), as_of, keep)


def build_warehouse(spark: SparkSession, raw: dict[str, DataFrame], root: str, as_of: str = model.DEFAULT_AS_OF,
                    keep: int = 2) -> DataFrame:
    """The nightly build over given source tables, into the stores under ``root``.

    Every stage is written before the next reads it, which cuts the lineage. Readers keep seeing the
    previous warehouse until the new one is complete. Every build numbers its rows from 1, so the same
    tables give the same warehouse, keys included.
    """
    audit = TableStore(spark, f"{root}/audit")
    _write_all(audit, {"audit_findings": quality.audit_report(raw, as_of)})
    cleaned = _cleanse_written(TableStore(spark, f"{root}/cleansed"), raw)
    repaired, id_map = cleanse.repair_tables(cleaned, as_of)
    repaired = _write_all(TableStore(spark, f"{root}/repaired"), {**repaired, "id_map": id_map})
    source = {n: repaired.get(n, cleaned[n]) for n in model.SOURCE_TABLES}
    staged = staging.stage_tables(source, standardize_country=True)
    staged = _write_all(TableStore(spark, f"{root}/staging"), {f"stg_{n}": df for n, df in staged.items()})
    store = TableStore(spark, f"{root}/warehouse")
    tables = {n[len("stg_"):]: df for n, df in staged.items()}
    if store.manifest().tables:
        report = wh.full_refresh(store, tables, reseed=True).select("table_name", "row_count")
    else:
        report = wh.initial_load(store, tables)
    store.keep_versions(keep)
    for stage in ("audit", "cleansed", "repaired", "staging"):
        TableStore(spark, f"{root}/{stage}").keep_versions(1)
    return report


def published_warehouse(spark: SparkSession, root: str, version: int | None = None) -> dict[str, DataFrame]:
    """The warehouse that nightly builds keep under ``root``, for reports and ad-hoc queries.

    ``version`` opens that of an earlier night; ``published_versions`` lists those that remain.
    """
    store = TableStore(spark, f"{root}/warehouse")
    return wh.warehouse_tables(store, store.manifest(version))


def published_versions(spark: SparkSession, root: str) -> list[int]:
    """The versions of the warehouse under ``root`` that can be read, oldest first; every night makes one."""
    return TableStore(spark, f"{root}/warehouse").versions()


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------- invented data

def _seeded_store(spark: SparkSession, source_dir: str, label: str) -> tuple[TableStore, dict[str, DataFrame]]:
    """A store whose tables start as the given extracts, so a run can append to them."""
    store = TableStore(spark, new_work_dir(spark, label))
    tables = _tables(spark, source_dir)
    store.publish({n: TableEntry([f"{source_dir.rstrip('/')}/{n}.parquet"], model.SOURCE_TABLES[n].schema.json(), 0)
                   for n in tables})
    return store, tables


def generate_tables(spark: SparkSession, source_dir: str, seed: int = 42,
                    as_of: str = model.DEFAULT_AS_OF, counts: dict[str, int] | None = None) -> DataFrame:
    """Append a batch of invented rows to ten source tables; rows added and id range per table."""
    store, tables = _seeded_store(spark, source_dir, "generate")
    report, _ = _generate_into(store, tables, seed, as_of, counts)
    return report


def _generate_into(store: TableStore, tables: dict[str, DataFrame], seed: int, as_of: str,
                   counts: dict[str, int] | None):
    spark = store.spark
    batches = generate.plan_batches(generate.current_max_ids(tables), counts)
    rows = generate.generated_rows(spark, batches, seed, as_of)
    for name in generate.GENERATE_ORDER:
        store.append(name, rows[name])
    report = spark.createDataFrame(
        [(b.table, b.size, b.first_id, b.last_id) for b in batches.values()],
        "table_name string, rows_added bigint, first_id bigint, last_id bigint")
    return report, batches


def generate_bridge(spark: SparkSession, source_dir: str, n: int = 50, seed: int = 42) -> DataFrame:
    """Generate a batch, then add up to ``n`` new playlist-track pairs among its playlists and tracks."""
    store, tables = _seeded_store(spark, source_dir, "bridge")
    _, batches = _generate_into(store, tables, seed, model.DEFAULT_AS_OF, None)
    pairs = generate.bridge_pairs(spark, batches["playlist"], batches["track"], store.table("playlist_track"), n, seed)
    path = store.write_folder("playlist_track_new", pairs)
    added = spark.read.parquet(path)
    store.append("playlist_track", added)
    return added
