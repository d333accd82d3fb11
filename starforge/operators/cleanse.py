"""Cleansing and repair operators. Each returns new DataFrames; nothing is changed in place.

Every rule keeps three-valued logic explicit: NULL references and NULL values
survive the orphan and range rules, while record matching treats NULL as equal
to NULL.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import model
from ..functions.dates import as_of_literal
from ..functions.text import trim_spaces
from ..session import saved
from ..spec import TableSpec


def dedupe_by_key(df: DataFrame, key: Iterable[str]) -> DataFrame:
    """One row per key value; the survivor is the smallest row by the other columns.

    Columns compare in table order, ascending, NULLs first, text by code point,
    so the result does not depend on input order or partitioning. The minimum
    is combined map-side before the shuffle, so a key held by a large share of
    the rows costs no more than any other.
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key]
    if not rest:
        return df.distinct()
    best = df.groupBy(*key).agg(F.min(F.struct(*rest)).alias("_best"))
    return best.select(*key, *[F.col("_best")[c].alias(c) for c in rest]).select(*df.columns)


def dedupe_tables(tables: dict[str, DataFrame], specs: dict[str, TableSpec] | None = None) -> dict[str, DataFrame]:
    specs = specs or model.SOURCE_TABLES
    return {n: dedupe_by_key(df, specs[n].key) for n, df in tables.items()}


def repeated_keys(df: DataFrame, key: list[str]) -> tuple[DataFrame, list[Column]]:
    """The keys that several rows hold, and the condition by which rows of ``df`` match them.

    They are written, so the planner knows their size when it chooses how to join them.
    """
    repeated = saved(df.groupBy(*key).agg(F.count("*").alias("_n")).where("_n > 1").select(*[F.col(k).alias(f"_{k}") for k in key]), "repeated-keys")
    return repeated, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key]


def dedupe_stored(tables: dict[str, DataFrame], specs: dict[str, TableSpec] | None = None, parallel: int = 4) -> dict[str, DataFrame]:
    """The rows of dedupe_tables, for tables that are read from files.

    Keys are counted first, and only rows whose key repeats are compared. All others pass as they are read,
    with the columns that later steps need, instead of being sorted and shuffled whole.
    """
    specs = specs or model.SOURCE_TABLES

    def one(name: str) -> DataFrame:
        df, key = tables[name], list(specs[name].key)
        if set(df.columns) <= set(key):
            return df.distinct()
        repeated, same = repeated_keys(df, key)
        return df.join(repeated, same, "left_anti").unionByName(dedupe_by_key(df.join(repeated, same, "left_semi"), key))

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return dict(zip(tables, pool.map(one, tables)))


def fill_required(
    df: DataFrame,
    text_columns: Iterable[str],
    placeholder: str = model.FILL_PLACEHOLDER,
    defaults: dict[str, object] | None = None,
) -> DataFrame:
    """Replace NULLs in required text columns with a placeholder.

    Numeric columns are filled only from an explicit default; otherwise their
    NULLs are left for the audit to report.
    """
    fills: dict[str, Column] = {c: F.coalesce(F.col(c), F.lit(placeholder)) for c in text_columns}
    for c, v in (defaults or {}).items():
        fills[c] = F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
    return df.withColumns(fills) if fills else df


def keep_referenced(df: DataFrame, references: Iterable[tuple[str, DataFrame, str]]) -> DataFrame:
    """Keep rows whose every reference is NULL or matches a parent key.

    ``references`` holds (child column, parent frame, parent key column). Each
    reference is one left join to the parent's distinct keys, so a child with
    several references is scanned once and rows with a NULL reference are
    never matched against anything.
    """
    out = df
    for i, (column, parent, parent_column) in enumerate(references):
        hit = f"_parent_{i}"
        keys = parent.select(F.col(parent_column).alias(hit)).where(F.col(hit).isNotNull()).distinct()
        out = (
            out.join(keys, F.col(column) == F.col(hit), "left")
            .where(F.col(column).isNull() | F.col(hit).isNotNull())
            .drop(hit)
        )
    return out


def drop_orphans(
    tables: dict[str, DataFrame],
    specs: dict[str, TableSpec] | None = None,
    order: list[str] | None = None,
    skip: Iterable[tuple[str, str]] = (("employee", "reports_to"),),
) -> dict[str, DataFrame]:
    """Delete children whose non-NULL reference has no parent, parents first.

    Each table is checked against its parents as already cleaned, so a row
    whose parent was deleted goes as well. The manager self-reference is
    skipped by default: deleting along it would cascade through the tree.
    """
    specs = specs or model.SOURCE_TABLES
    order = order or [n for n in model.PARENTS_FIRST if n in tables]
    skip = set(skip)
    out = dict(tables)
    for name in order:
        refs = [
            (fk.column, out[fk.parent], fk.parent_column)
            for fk in specs[name].foreign_keys
            if (name, fk.column) not in skip and fk.parent in out
        ]
        if refs:
            out[name] = keep_referenced(out[name], refs)
    return out


def trim_strings(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Strip leading and trailing spaces (U+0020 only) from the given columns."""
    return df.withColumns({c: trim_spaces(c) for c in columns})


_OPS = {">": lambda c, v: c > v, ">=": lambda c, v: c >= v, "<": lambda c, v: c < v, "<=": lambda c, v: c <= v}


def range_rule(column: str, op: str, bound: object) -> Column:
    return _OPS[op](F.col(column), F.lit(bound))


def drop_out_of_range(df: DataFrame, rules: Iterable[tuple[str, str, object]]) -> DataFrame:
    """Delete rows where a rule is false; a NULL value leaves its rule unknown and the row stays."""
    cond = F.lit(True)
    for column, op, bound in rules:
        cond = cond & F.coalesce(range_rule(column, op, bound), F.lit(True))
    return df.where(cond)


def rules_for(table: str) -> list[tuple[str, str, object]]:
    return [(c, op, b) for t, c, op, b in model.RANGE_RULES if t == table]


def standardize_values(
    df: DataFrame,
    column: str,
    mapping: dict[str, str],
    collation: str = "exact",
) -> DataFrame:
    """Map spelling variants to their standard value; other values and NULL pass.

    ``collation='lcase_rtrim'`` ignores case and trailing spaces, as a
    case-insensitive database collation would; leading spaces still block a match.
    """
    if collation == "exact":
        pairs = mapping.items()
        probe = F.col(column)
    elif collation == "lcase_rtrim":
        pairs = {k.lower().rstrip(" "): v for k, v in mapping.items()}.items()
        probe = F.lower(F.rtrim(F.col(column)))
    else:
        raise ValueError(f"unknown collation {collation!r}")
    lookup = F.create_map(*[F.lit(x) for kv in pairs for x in kv])
    return df.withColumn(column, F.coalesce(F.element_at(lookup, probe), F.col(column)))


def standardize_countries(df: DataFrame, collation: str = "exact", column: str = "country") -> DataFrame:
    return standardize_values(df, column, model.COUNTRY_MAP, collation)


def merge_duplicates(df: DataFrame, table_name: str, key: str) -> tuple[DataFrame, DataFrame]:
    """Records stored under several ids: keep the lowest id of each group of equal rows.

    Rows are grouped by all non-key columns, NULL equal to NULL. Returns the
    kept rows and the map (table_name, old_id, keep_id) of removed ids. The
    group minimum is combined map-side, then joined back null-safely.
    """
    rest = [c for c in df.columns if c != key]
    if not rest:
        empty = df.sparkSession.createDataFrame([], "table_name string, old_id bigint, keep_id bigint")
        return df, empty
    aliases = [f"_g{i}" for i in range(len(rest))]
    groups = df.groupBy(*[F.col(c).alias(a) for c, a in zip(rest, aliases)]).agg(F.min(key).alias("_keep"))
    cond = [F.col(c).eqNullSafe(F.col(a)) for c, a in zip(rest, aliases)]
    tagged = df.join(groups, cond, "inner").drop(*aliases)
    kept = tagged.where(F.col(key) == F.col("_keep")).drop("_keep")
    id_map = tagged.where(F.col(key) != F.col("_keep")).select(
        F.lit(table_name).alias("table_name"),
        F.col(key).cast("bigint").alias("old_id"),
        F.col("_keep").cast("bigint").alias("keep_id"),
    )
    return kept, id_map


def repoint_foreign_keys(df: DataFrame, column: str, id_map: DataFrame) -> DataFrame:
    """Rewrite references to removed ids with the kept id; other values and NULL stay."""
    m = id_map.select(F.col("old_id").alias("_old"), F.col("keep_id").alias("_new"))
    return (
        df.join(m, F.col(column) == F.col("_old"), "left")
        .withColumn(column, F.coalesce(F.col("_new"), F.col(column)))
        .drop("_old", "_new")
        .select(*df.columns)
    )


def clamp_future_dates(df: DataFrame, column: str, as_of: str = model.DEFAULT_AS_OF) -> DataFrame:
    """Set timestamps later than ``as_of`` to ``as_of``; NULL stays NULL (``least`` would not)."""
    t = as_of_literal(as_of)
    return df.withColumn(column, F.when(F.col(column) > t, t).otherwise(F.col(column)))


# References that the repair job rewrites after merging: child table and column -> merged parent.
REPOINTED = [
    ("album", "artist_id", "artist"),
    ("track", "genre_id", "genre"),
    ("track", "media_type_id", "media_type"),
    ("playlist_track", "playlist_id", "playlist"),
]


def cleanse_table(
    name: str,
    df: DataFrame,
    specs: dict[str, TableSpec] | None = None,
    numeric_defaults: dict[str, object] | None = None,
    collation: str = "exact",
) -> DataFrame:
    """The row-local rules of the chain for one table: dedupe, fill, trim, ranges, countries."""
    specs = specs or model.SOURCE_TABLES
    out = dedupe_stored({name: df}, specs)[name]
    if name in model.FILL_TEXT:
        out = fill_required(out, model.FILL_TEXT[name], defaults=numeric_defaults)
    if name in model.TRIM_COLUMNS:
        out = trim_strings(out, model.TRIM_COLUMNS[name])
    rules = rules_for(name)
    if rules:
        out = drop_out_of_range(out, rules)
    if name == "store_customer":
        out = standardize_countries(out, collation)
    return out


# Cleansing waves: every table's parents are in earlier waves.
CLEANSE_WAVES = [
    ["artist", "genre", "media_type", "employee", "playlist"],
    ["album", "store_customer"],
    ["track", "invoice"],
    ["invoice_line", "playlist_track"],
]


def cleanse_tables(
    tables: dict[str, DataFrame],
    specs: dict[str, TableSpec] | None = None,
    numeric_defaults: dict[str, dict[str, object]] | None = None,
    collation: str = "exact",
    finish: Callable[[str, DataFrame], DataFrame] | None = None,
    parallel: int = 4,
) -> dict[str, DataFrame]:
    """The fixed rule chain over every given table.

    The chain is: dedupe by key; fill required text; drop orphans parents
    first; trim spaces; drop out-of-range rows; standardise countries; drop
    orphans again, so that no child of a removed row survives. No rule but the
    orphan checks changes which keys or references a table holds, and the
    final parents are a subset of the parents of the first orphan pass, so one
    orphan check per table against its final parents gives the same result.
    Tables are therefore finished parents first, and ``finish`` (for example
    a write that returns the written table) lets children read their parents
    from storage instead of recomputing them.
    """
    specs = specs or model.SOURCE_TABLES
    numeric_defaults = numeric_defaults or {}
    done: dict[str, DataFrame] = {}

    def one(name: str) -> DataFrame:
        out = cleanse_table(name, tables[name], specs, numeric_defaults.get(name), collation)
        refs = [(fk.column, done[fk.parent], fk.parent_column) for fk in specs[name].foreign_keys
                if fk.parent != name and fk.parent in done]
        if refs:
            out = keep_referenced(out, refs)
        return finish(name, out) if finish else out

    # Tables of one wave are independent; when ``finish`` runs Spark jobs they go side by side.
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for wave in CLEANSE_WAVES:
            names = [n for n in wave if n in tables]
            for name, df in zip(names, pool.map(one, names)):
                done[name] = df
    return done


def repair_tables(
    tables: dict[str, DataFrame],
    as_of: str = model.DEFAULT_AS_OF,
    specs: dict[str, TableSpec] | None = None,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Merge records entered twice, repoint their references, clamp future invoice dates.

    Works on tables already deduplicated by key. Returns the repaired tables
    and the union of the id maps.
    """
    specs = specs or model.SOURCE_TABLES
    out = dict(tables)
    maps: dict[str, DataFrame] = {}
    for name in model.MERGE_TABLES:
        if name in out:
            out[name], maps[name] = merge_duplicates(out[name], name, specs[name].key[0])
    for child, column, parent in REPOINTED:
        if child in out and parent in maps:
            out[child] = repoint_foreign_keys(out[child], column, maps[parent])
    if "playlist_track" in out:
        out["playlist_track"] = out["playlist_track"].distinct()
    if "invoice" in out:
        out["invoice"] = clamp_future_dates(out["invoice"], "invoice_date", as_of)
    spark = next(iter(tables.values())).sparkSession
    id_map = spark.createDataFrame([], "table_name string, old_id bigint, keep_id bigint")
    for m in maps.values():
        id_map = id_map.unionByName(m)
    return out, id_map
