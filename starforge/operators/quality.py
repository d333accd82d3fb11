"""Profiling, data-quality audit and post-cleansing verification.

Audit operators return findings as DataFrames rather than printed text. Checks
on one table share a single aggregation pass over it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import model
from ..functions.dates import as_of_literal
from ..spec import TableSpec
from .cleanse import range_rule, rules_for


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _counts_long(df: DataFrame, table: str, counts: dict[str, object], value_name: str) -> DataFrame:
    """One aggregation pass computing ``counts`` (column -> condition), one row per column."""
    row = df.agg(*[F.count_if(cond).alias(c) for c, cond in counts.items()])
    stacked = row.unpivot([], list(counts), "column_name", value_name)
    return stacked.select(
        F.lit(table).alias("table_name"), "column_name", F.col(value_name).cast("bigint").alias(value_name)
    )


def profile_tables(
    tables: dict[str, DataFrame], specs: dict[str, TableSpec] | None = None, prefix: str = ""
) -> DataFrame:
    """One row per declared column: type, width, nullability, key role, parent and row count."""
    specs = specs or model.SOURCE_TABLES
    names = [n for n in tables if n.startswith(prefix)]
    spark = next(iter(tables.values())).sparkSession
    meta = []
    for n in names:
        spec = specs[n]
        parents = {fk.column: f"{fk.parent}.{fk.parent_column}" for fk in spec.foreign_keys}
        for c in spec.columns:
            meta.append((n, c.name, c.dtype, c.width, not (c.required or c.name in spec.key),
                         c.name in spec.key, parents.get(c.name)))
    schema = ("table_name string, column_name string, data_type string, max_width int, "
              "nullable boolean, is_key boolean, parent string")
    if not names:
        return spark.createDataFrame([], schema + ", row_count bigint")
    meta_df = spark.createDataFrame(meta, schema)
    counts = _union([tables[n].agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(n).alias("table_name"), "row_count") for n in names])
    return meta_df.join(F.broadcast(counts), "table_name", "left")


def sample_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows ordered by all columns ascending, NULLs first (a top-k, not a sort)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)


def audit_nulls(tables: dict[str, DataFrame], specs: dict[str, TableSpec] | None = None) -> DataFrame:
    """NULL counts of every key and required column; zero counts included."""
    specs = specs or model.SOURCE_TABLES
    return _union([
        _counts_long(df, n, {c: F.col(c).isNull() for c in specs[n].required_columns}, "null_count")
        for n, df in tables.items()
    ])


def audit_duplicate_keys(tables: dict[str, DataFrame], specs: dict[str, TableSpec] | None = None) -> DataFrame:
    """Every non-NULL key value held by two or more rows, with its number of rows."""
    specs = specs or model.SOURCE_TABLES
    frames = []
    for n, df in tables.items():
        key = specs[n].key
        notnull = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
        frames.append(
            df.where(notnull).groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(n).alias("table_name"),
                    F.concat_ws(",", *[F.col(k).cast("string") for k in key]).alias("key_value"),
                    "occurrences")
        )
    return _union(frames)


def orphan_count(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Rows of ``child`` whose non-NULL ``column`` equals no parent key (a one-row frame).

    Rows are counted per value first, so a value held by many rows is joined once.
    """
    keys = parent.select(F.col(parent_column).alias("_pk")).where(F.col("_pk").isNotNull())
    values = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    return (values.join(keys, F.col(column) == F.col("_pk"), "left_anti")
            .agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("orphans")))


def audit_foreign_keys(tables: dict[str, DataFrame], specs: dict[str, TableSpec] | None = None) -> DataFrame:
    """Orphan counts for every reference, the manager self-reference included."""
    specs = specs or model.SOURCE_TABLES
    frames = []
    for child, column, parent, pcol in model.referencing_columns(specs):
        if child in tables and parent in tables:
            frames.append(orphan_count(tables[child], column, tables[parent], pcol).select(
                F.lit(child).alias("table_name"), F.lit(column).alias("column_name"),
                F.lit(parent).alias("parent_table"), F.col("orphans").cast("bigint")))
    return _union(frames)


def audit_negatives(tables: dict[str, DataFrame], columns: dict[str, list[str]] | None = None) -> DataFrame:
    columns = columns or model.SIGNED_COLUMNS
    return _union([
        _counts_long(tables[n], n, {c: F.col(c) < 0 for c in cols}, "negatives")
        for n, cols in columns.items() if n in tables
    ])


def audit_future_dates(
    tables: dict[str, DataFrame], as_of: str = model.DEFAULT_AS_OF, columns: dict[str, list[str]] | None = None
) -> DataFrame:
    columns = columns or model.DATE_COLUMNS
    t = as_of_literal(as_of)
    return _union([
        _counts_long(tables[n], n, {c: F.col(c) > t for c in cols}, "future_count")
        for n, cols in columns.items() if n in tables
    ])


def audit_redundant_rows(tables: dict[str, DataFrame], specs: dict[str, TableSpec] | None = None) -> DataFrame:
    """Groups of rows equal in every non-key column (NULL equal to NULL), and their rows."""
    specs = specs or model.SOURCE_TABLES
    frames = []
    for n, df in tables.items():
        rest = specs[n].non_key_columns
        if not rest:
            continue
        groups = df.groupBy(*rest).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        frames.append(groups.agg(
            F.count(F.lit(1)).cast("bigint").alias("redundant_groups"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("redundant_rows"),
        ).select(F.lit(n).alias("table_name"), "redundant_groups", "redundant_rows"))
    return _union(frames)


def audit_report(
    tables: dict[str, DataFrame], as_of: str = model.DEFAULT_AS_OF, specs: dict[str, TableSpec] | None = None
) -> DataFrame:
    """Every non-zero finding of the null, key, reference, sign, date and redundancy checks."""
    specs = specs or model.SOURCE_TABLES
    cols = ["table_name", "check_name", "column_name", "detail", "violations"]
    null_s = F.lit(None).cast("string")
    parts = [
        _column_checks(tables, specs, as_of),
        audit_duplicate_keys(tables, specs).join(
            _key_names(tables, specs), "table_name").select(
            "table_name", F.lit("duplicate_key").alias("check_name"), "column_name",
            F.col("key_value").alias("detail"), F.col("occurrences").alias("violations")),
        audit_foreign_keys(tables, specs).select("table_name", F.lit("foreign_key").alias("check_name"),
                                                 "column_name", null_s.alias("detail"),
                                                 F.col("orphans").alias("violations")),
        audit_redundant_rows(tables, specs).select("table_name", F.lit("redundant").alias("check_name"),
                                                   null_s.alias("column_name"), null_s.alias("detail"),
                                                   F.col("redundant_groups").alias("violations")),
    ]
    return _union([p.select(*cols) for p in parts]).where(F.col("violations") > 0)


def _column_checks(tables: dict[str, DataFrame], specs: dict[str, TableSpec], as_of: str) -> DataFrame:
    """The null, sign and future-date counts of each table in one aggregation pass over it."""
    t = as_of_literal(as_of)
    frames = []
    for n, df in tables.items():
        checks = [("nulls", c, F.col(c).isNull()) for c in specs[n].required_columns]
        checks += [("negative", c, F.col(c) < 0) for c in model.SIGNED_COLUMNS.get(n, [])]
        checks += [("future_date", c, F.col(c) > t) for c in model.DATE_COLUMNS.get(n, [])]
        names = [f"_{i}" for i in range(len(checks))]
        row = df.agg(*[F.count_if(cond).alias(a) for (_, _, cond), a in zip(checks, names)])
        check_of = F.create_map(*[F.lit(x) for a, (check, _, _) in zip(names, checks) for x in (a, check)])
        column_of = F.create_map(*[F.lit(x) for a, (_, col, _) in zip(names, checks) for x in (a, col)])
        long = row.unpivot([], names, "_slot", "violations")
        frames.append(long.select(F.lit(n).alias("table_name"),
                                  F.element_at(check_of, F.col("_slot")).alias("check_name"),
                                  F.element_at(column_of, F.col("_slot")).alias("column_name"),
                                  F.lit(None).cast("string").alias("detail"),
                                  F.col("violations").cast("bigint").alias("violations")))
    return _union(frames)


def _key_names(tables: dict[str, DataFrame], specs: dict[str, TableSpec]) -> DataFrame:
    spark: SparkSession = next(iter(tables.values())).sparkSession
    return F.broadcast(spark.createDataFrame([(n, ",".join(specs[n].key)) for n in tables],
                                             "table_name string, column_name string"))


# The post-cleansing check on tracks adds the range tests to the required-value test.
def _required_extra(table: str) -> list:
    return [F.col("milliseconds") <= 0, F.col("unit_price") < 0] if table == "track" else []



REQUIRED_CHECKED = {
    "album": ["title", "artist_id"],
    "store_customer": ["first_name", "last_name", "email"],
    "employee": ["last_name", "first_name"],
    "track": ["name", "media_type_id"],
}
WHITESPACE_CHECKED = {"store_customer": "first_name", "employee": "last_name", "track": "name"}


def _rows(df: DataFrame, table: str, key: str, cond) -> DataFrame:
    return df.where(cond).select(F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("row_id"))


def verify_required(tables: dict[str, DataFrame], specs: dict[str, TableSpec] | None = None) -> DataFrame:
    specs = specs or model.SOURCE_TABLES
    frames = []
    for n, cols in REQUIRED_CHECKED.items():
        if n not in tables:
            continue
        conds = [F.col(c).isNull() for c in cols] + _required_extra(n)
        cond = reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conds])
        frames.append(_rows(tables[n], n, specs[n].key[0], cond))
    return _union(frames)


# References the post-cleansing check covers: all but the manager self-reference.
VERIFIED_CHILDREN = ["album", "track", "store_customer", "invoice", "invoice_line", "playlist_track"]


def verify_orphans(tables: dict[str, DataFrame], specs: dict[str, TableSpec] | None = None) -> DataFrame:
    """Rows that break any reference, each once: one left join per reference, then OR the misses."""
    specs = specs or model.SOURCE_TABLES
    frames = []
    for n in VERIFIED_CHILDREN:
        if n not in tables:
            continue
        spec = specs[n]
        df = tables[n]
        broken = F.lit(False)
        for i, fk in enumerate(spec.foreign_keys):
            if fk.parent not in tables:
                continue
            hit = f"_hit{i}"
            keys = tables[fk.parent].select(F.col(fk.parent_column).alias(hit)).where(
                F.col(hit).isNotNull()).distinct()
            df = df.join(keys, F.col(fk.column) == F.col(hit), "left")
            broken = broken | (F.col(fk.column).isNotNull() & F.col(hit).isNull())
        id2 = F.col("track_id") if n == "playlist_track" else F.lit(None)
        frames.append(df.where(broken).select(F.lit(n).alias("table_name"),
                                              F.col(spec.key[0]).cast("bigint").alias("id1"),
                                              id2.cast("bigint").alias("id2")))
    return _union(frames)


def verify_whitespace(tables: dict[str, DataFrame], specs: dict[str, TableSpec] | None = None) -> DataFrame:
    specs = specs or model.SOURCE_TABLES
    return _union([
        _rows(tables[n], n, specs[n].key[0],
              F.coalesce(F.col(c).startswith(" ") | F.col(c).endswith(" "), F.lit(False)))
        for n, c in WHITESPACE_CHECKED.items() if n in tables
    ])


def verify_ranges(tables: dict[str, DataFrame], specs: dict[str, TableSpec] | None = None) -> DataFrame:
    specs = specs or model.SOURCE_TABLES
    frames = []
    for n in ("track", "invoice", "invoice_line"):
        if n not in tables:
            continue
        broken = reduce(lambda a, b: a | b,
                        [F.coalesce(~range_rule(c, op, b), F.lit(False)) for c, op, b in rules_for(n)])
        frames.append(_rows(tables[n], n, specs[n].key[0], broken))
    return _union(frames)


def country_variants() -> list[str]:
    """Spellings that the country standardisation maps, without the standard values themselves."""
    standards = set(model.COUNTRY_MAP.values())
    return [k for k in model.COUNTRY_MAP if k not in standards]


def verify_standard_values(customers: DataFrame, column: str = "country") -> DataFrame:
    return customers.select(column).where(F.col(column).isin(country_variants())).distinct()


def cleanse_verification(tables: dict[str, DataFrame], specs: dict[str, TableSpec] | None = None) -> DataFrame:
    """The 28 post-cleansing checks, one count each, zeros included."""
    specs = specs or model.SOURCE_TABLES
    spark: SparkSession = next(iter(tables.values())).sparkSession
    expected = [("duplicate_key", n) for n in model.SOURCE_TABLES]
    expected += [("required", n) for n in REQUIRED_CHECKED]
    expected += [("orphan", n) for n in VERIFIED_CHILDREN]
    expected += [("whitespace", n) for n in WHITESPACE_CHECKED]
    expected += [("range", n) for n in ("track", "invoice", "invoice_line")]
    expected += [("country", "store_customer")]
    grid = spark.createDataFrame(expected, "check_name string, table_name string")
    found = _union([
        audit_duplicate_keys(tables, specs).groupBy("table_name").agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit("duplicate_key").alias("check_name"), "table_name", "violations"),
        verify_required(tables, specs).groupBy("table_name").agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit("required").alias("check_name"), "table_name", "violations"),
        verify_orphans(tables, specs).groupBy("table_name").agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit("orphan").alias("check_name"), "table_name", "violations"),
        verify_whitespace(tables, specs).groupBy("table_name").agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit("whitespace").alias("check_name"), "table_name", "violations"),
        verify_ranges(tables, specs).groupBy("table_name").agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit("range").alias("check_name"), "table_name", "violations"),
        verify_standard_values(tables["store_customer"]).agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit("country").alias("check_name"), F.lit("store_customer").alias("table_name"), "violations"),
    ])
    return grid.join(F.broadcast(found), ["check_name", "table_name"], "left").select(
        "check_name", "table_name", F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"))
