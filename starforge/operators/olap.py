"""OLAP over the sales star: ad-hoc queries, the wide view, the cube and its operations.

The cube stays in long form, one row per populated cell, because genre x
media type x artist has no bound and a wide pivot would have to discover its
columns. A wide presentation pivots only an explicit list of members.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .dimensions import SALE_YEAR, join_dates, warehouse_schemas

CUBE_LEVELS = ["year", "quarter", "month", "day", "genre_name", "media_type_name", "artist_name"]
ROW_LEVELS = CUBE_LEVELS[:4]
COLUMN_LEVELS = CUBE_LEVELS[4:]

# Dimension attributes as the wide view names them: (dimension, fact key, column, view name).
VIEW_ATTRIBUTES = [
    ("dim_date", "date_key", "date", "date"),
    ("dim_date", "date_key", "year", "year"),
    ("dim_date", "date_key", "quarter", "quarter"),
    ("dim_date", "date_key", "month", "month"),
    ("dim_date", "date_key", "day", "day"),
    ("dim_customer", "customer_key", "first_name", "customer_first_name"),
    ("dim_customer", "customer_key", "last_name", "customer_last_name"),
    ("dim_customer", "customer_key", "company", "company"),
    ("dim_customer", "customer_key", "city", "city"),
    ("dim_customer", "customer_key", "state", "state"),
    ("dim_customer", "customer_key", "country", "country"),
    ("dim_employee", "employee_key", "first_name", "employee_first_name"),
    ("dim_employee", "employee_key", "last_name", "employee_last_name"),
    ("dim_employee", "employee_key", "title", "employee_title"),
    ("dim_track", "track_key", "name", "track_name"),
    ("dim_track", "track_key", "composer", "composer"),
    ("dim_track", "track_key", "milliseconds", "milliseconds"),
    ("dim_album", "album_key", "title", "album_title"),
    ("dim_artist", "artist_key", "name", "artist_name"),
    ("dim_genre", "genre_key", "name", "genre_name"),
    ("dim_media_type", "media_type_key", "name", "media_type_name"),
]

STAR_VIEW_COLUMNS = [
    "sales_key", "date", "year", "quarter", "month", "day", "customer_first_name", "customer_last_name",
    "country", "employee_first_name", "employee_last_name", "track_name", "album_title", "artist_name",
    "genre_name", "media_type_name", "quantity", "unit_price", "total_amount",
]


def wide_view(fact: DataFrame, dims: dict[str, DataFrame], attributes: list[str] | None = None) -> DataFrame:
    """The fact left-joined to the dimensions holding ``attributes`` (all when None).

    Only the dimensions a query names are joined. The artist is reached
    through the album's artist key. A missing match leaves NULLs and keeps
    the row; each dimension holds its key once, so no row is repeated.
    """
    wanted = VIEW_ATTRIBUTES if attributes is None else [a for a in all_attributes() if a[3] in attributes]
    out = fact
    by_dim: dict[str, list[tuple[str, str]]] = {}
    for dim, _, col, name in wanted:
        by_dim.setdefault(dim, []).append((col, name))
    if "dim_artist" in by_dim:
        by_dim.setdefault("dim_album", [])
    joined_album = False
    # Tables that may have to be shuffled come first, while the rows are narrow; small ones add their text last.
    for dim in ["dim_customer", "dim_track", "dim_album", "dim_employee", "dim_date", "dim_genre", "dim_media_type"]:
        if dim not in by_dim:
            continue
        key = next(a[1] for a in VIEW_ATTRIBUTES if a[0] == dim)
        if dim == "dim_date":
            names = [n for _, n in by_dim[dim]]
            extra = [] if "year" in names else ["year"]
            out = join_dates(out, dims[dim].select(key, *names, *extra), "left").drop(*extra)
            continue
        cols = [F.col(c).alias(n) for c, n in by_dim[dim]]
        if dim == "dim_album" and "dim_artist" in by_dim:
            cols.append(F.col("artist_key").alias("_artist_key"))
            joined_album = True
        side = dims[dim].select(F.col(key).alias(f"_{key}"), *cols)
        out = out.join(side, F.col(key) == F.col(f"_{key}"), "left").drop(f"_{key}")
    if joined_album:
        art = dims["dim_artist"].select(F.col("artist_key").alias("_ak"),
                                        *[F.col(c).alias(n) for c, n in by_dim["dim_artist"]])
        out = out.join(art, F.col("_artist_key") == F.col("_ak"), "left").drop("_ak", "_artist_key")
    return out


def star_view(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Each fact row with the attributes of all eight dimensions; clashing names prefixed."""
    return wide_view(fact, dims, STAR_VIEW_COLUMNS).select(*STAR_VIEW_COLUMNS)


@dataclass
class OLAPQuery:
    """An ad-hoc query: select items, AND-ed filters and grouping, as Spark SQL fragments.

    Fragments come from a trusted caller and may name fact columns and the
    wide view's dimension attributes (``year(date) = 2023``).
    """

    select: list[str]
    group_by: list[str] = field(default_factory=list)
    filters: list[str] = field(default_factory=list)


_IDENT = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def all_attributes() -> list[tuple[str, str, str, str]]:
    """The view's attributes and every other dimension column that is no surrogate key.

    A column keeps its name unless the fact or another attribute has it; then the dimension's name
    goes in front, as in ``customer_address``.
    """
    schemas = warehouse_schemas()
    found, known = list(VIEW_ATTRIBUTES), {(a[0], a[2]) for a in VIEW_ATTRIBUTES}
    keys = {a[0]: a[1] for a in VIEW_ATTRIBUTES}
    rest = [(dim, key, c) for dim, key in keys.items() for c in schemas[dim].names
            if (dim, c) not in known and not c.endswith("_key")]
    taken = {a[3] for a in found} | set(schemas["fact_sales"].names)
    plain = [c for _, _, c in rest]
    for dim, key, c in rest:
        clash = c in taken or plain.count(c) > 1
        found.append((dim, key, c, f"{dim.removeprefix('dim_')}_{c}" if clash else c))
    return found


def _named_attributes(query: OLAPQuery) -> list[str]:
    tokens = {t.lower() for frag in query.select + query.group_by + query.filters for t in _IDENT.findall(frag)}
    return sorted(a[3] for a in all_attributes() if a[3].lower() in tokens)


def olap_query(fact: DataFrame, dims: dict[str, DataFrame], query: OLAPQuery) -> DataFrame:
    """Run an ad-hoc query; its output is the select items in order, then ``count``.

    Each filter is its own condition, wrapped and AND-ed; no grouping gives one
    grand-total row. Spark parses and optimises the fragments.
    """
    view = wide_view(fact, dims, _named_attributes(query))
    spark = fact.sparkSession

    def esc(s: str) -> str:
        return s.replace("{", "{{").replace("}", "}}")

    sql = "SELECT " + ", ".join(esc(s) for s in query.select) + ", count(*) AS count FROM {view}"
    if query.filters:
        sql += " WHERE " + " AND ".join(f"({esc(f)})" for f in query.filters)
    if query.group_by:
        sql += " GROUP BY " + ", ".join(esc(g) for g in query.group_by)
    return spark.sql(sql, view=view)


# Preset queries of the cube service.
SALES_BY_ALBUM_KEY = OLAPQuery(["album_key", "SUM(total_amount) AS total_sales"], ["album_key"])
SALES_BY_GENRE_KEY = OLAPQuery(["genre_key", "SUM(total_amount) AS total_sales"], ["genre_key"])


def sales_in_quarter_query(year: int = 2023, quarter: int = 1) -> OLAPQuery:
    return OLAPQuery(["date_key", "SUM(total_amount) AS total_sales"], ["date_key"],
                     [f"year = {int(year)}", f"quarter = {int(quarter)}"])


def coerce_join_keys(
    fact: DataFrame, dims: dict[str, DataFrame], required: dict[str, str] | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Check the cube's join keys; make album keys whole numbers and drop rows without one.

    Fails naming the table when a dimension lacks its key column. Returns the
    report (table_name, rows_in, rows_dropped, rows_kept), the kept fact rows
    and the kept album rows.
    """
    required = required or {
        "dim_date": "date_key", "dim_customer": "customer_key", "dim_employee": "employee_key",
        "dim_track": "track_key", "dim_album": "album_key", "dim_artist": "artist_key",
        "dim_genre": "genre_key", "dim_media_type": "media_type_key",
    }
    for name, key in required.items():
        if name not in dims or key not in dims[name].columns:
            raise ValueError(f"{name} lacks its key column {key}")

    def numeric(df: DataFrame) -> DataFrame:
        t = df.schema["album_key"].dataType
        if isinstance(t, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            return df.withColumn("album_key", F.col("album_key").cast("bigint"))
        return df.withColumn("album_key", F.col("album_key").try_cast("decimal(38,10)").try_cast("bigint"))

    fact_n = numeric(fact)
    album_n = numeric(dims["dim_album"])
    def counts(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows_in"),
                      F.count("album_key").cast("bigint").alias("rows_kept")).select(
            F.lit(name).alias("table_name"), "rows_in",
            (F.col("rows_in") - F.col("rows_kept")).alias("rows_dropped"), "rows_kept")

    report = counts(fact_n, "fact_sales").unionByName(counts(album_n, "dim_album"))
    return report, fact_n.where(F.col("album_key").isNotNull()), album_n.where(F.col("album_key").isNotNull())


def pivot_cube(view: DataFrame) -> DataFrame:
    """Long-form cube: total amount per populated (date levels x genre, media type, artist) cell."""
    return (
        view.dropna(subset=CUBE_LEVELS)
        .groupBy(*CUBE_LEVELS)
        .agg(F.sum("total_amount").alias("total_amount"))
    )


def one_per_name(dimension: DataFrame, key: str) -> DataFrame:
    """``key, _same, _name``: for every key with a name the smallest key of that name."""
    named = dimension.select(key, F.col("name").alias("_name")).dropna()
    return named.join(named.groupBy("_name").agg(F.min(key).alias("_same")), "_name").select(key, "_same", "_name")


def cube_from_fact(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The long cube computed from the fact directly; equal to pivot_cube of the star view.

    Every cube level is an attribute of the date, genre, media type or album (through it, the artist)
    dimension. Keys with the same name are made one first, in the small dimensions, so the fact is summed
    once, by numbers, and the finished cells only get their names.
    """
    names = {level: one_per_name(dims[dim], key) for level, dim, key in (
        ("genre_name", "dim_genre", "genre_key"), ("media_type_name", "dim_media_type", "media_type_key"), ("artist_name", "dim_artist", "artist_key"))}
    artists = dims["dim_album"].select("album_key", "artist_key").join(names["artist_name"], "artist_key").select("album_key", F.col("_same").alias("artist_name"))
    cells = fact.join(artists, "album_key")
    for level, key in (("genre_name", "genre_key"), ("media_type_name", "media_type_key")):
        cells = cells.join(names[level].select(key, F.col("_same").alias(level)), key)
    cells = (cells.groupBy("date_key", *[c for c in fact.columns if c == SALE_YEAR], *COLUMN_LEVELS)
             .agg(F.sum("total_amount").alias("total_amount")))
    cells = join_dates(cells, dims["dim_date"].select("date_key", *ROW_LEVELS).dropna())
    for level in COLUMN_LEVELS:
        named = names[level].select("_same", "_name").distinct()
        cells = cells.join(named, F.col(level) == F.col("_same")).drop(level, "_same").withColumnRenamed("_name", level)
    return cells.select(*CUBE_LEVELS, "total_amount")


def member_labels(members: list[tuple[str, str, str]]) -> list[str]:
    """Column labels 'genre | media type | artist', made unique when two members read alike."""
    labels, seen = [], set()
    for m in members:
        label, n = " | ".join(m), 1
        while label.lower() in seen:  # Spark takes names that differ only in case for one
            n += 1
            label = f"{' | '.join(m)} ({n})"
        seen.add(label.lower())
        labels.append(label)
    return labels


def wide_cube(cube: DataFrame, members: list[tuple[str, str, str]]) -> DataFrame:
    """Pivot the long cube for presentation: date levels down, the given column members across.

    Members are explicit (genre, media type, artist) triples, so the width is
    the caller's choice and never discovered from the data; empty cells are 0.
    The pivot runs on the members' positions, matched exactly by a join with
    the member list (bounded by the caller), so members whose labels read
    alike stay separate columns.
    """
    spark = cube.sparkSession
    member_df = spark.createDataFrame([(i, *m) for i, m in enumerate(members)],
                                      "_member int, _g string, _m string, _a string")
    cond = [(F.col(c) == F.col(a)) for c, a in zip(COLUMN_LEVELS, ["_g", "_m", "_a"])]
    positions = list(range(len(members)))
    wide = (
        cube.join(F.broadcast(member_df), cond, "inner")
        .groupBy(*ROW_LEVELS)
        .pivot("_member", positions)
        .agg(F.sum("total_amount"))
    )
    labels = member_labels(members)
    out = wide.select(*ROW_LEVELS, *[F.coalesce(F.col(f"`{i}`"), F.lit(0)).cast("decimal(20,2)").alias(label)
                                     for i, label in zip(positions, labels)])
    return out.orderBy(*ROW_LEVELS)


def olap_slice(cube: DataFrame, year: int = 2023, genre: str = "Rock", view: DataFrame | None = None) -> DataFrame:
    """Total per day of one year for one genre; days that sold only other genres show 0.

    Empty when the year or the genre is absent from the cube. The presence
    test is a semi join against at most one row. A cube that is not stored
    would be summed again for it; ``view``, the rows the cube sums, avoids that.
    """
    days = (
        cube.where(F.col("year") == F.lit(year))
        .groupBy("quarter", "month", "day")
        .agg(F.sum(F.when(F.col("genre_name") == F.lit(genre), F.col("total_amount"))
                   .otherwise(F.lit(0).cast("decimal(20,2)"))).cast("decimal(20,2)").alias("total_amount"))
    )
    cells = cube if view is None else view.dropna(subset=CUBE_LEVELS)
    present = cells.select(F.col("genre_name").alias("_g")).where(F.col("_g") == F.lit(genre)).limit(1)
    return days.withColumn("_g", F.lit(genre)).join(F.broadcast(present), "_g", "left_semi").drop("_g")


def olap_dice(view: DataFrame, genres: list[str] = ("Rock", "Jazz"), year: int = 2023,
              quarters: list[int] = (1, 2)) -> DataFrame:
    return (
        view.where(F.col("genre_name").isin(list(genres)) & (F.col("year") == F.lit(year))
                   & F.col("quarter").isin(list(quarters)))
        .groupBy("genre_name", "quarter").agg(F.sum("total_amount").alias("total_amount"))
    )


def olap_drill_down(view: DataFrame, genre: str = "Rock", year: int = 2023) -> DataFrame:
    return (
        view.where((F.col("genre_name") == F.lit(genre)) & (F.col("year") == F.lit(year)))
        .groupBy("month").agg(F.sum("total_amount").alias("total_amount"))
    )


def olap_roll_up(view: DataFrame, year: int = 2023) -> DataFrame:
    return view.where(F.col("year") == F.lit(year)).groupBy("quarter").agg(
        F.sum("total_amount").alias("total_amount"))
