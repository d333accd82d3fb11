"""Sales reports over the star schema: spending by region, and sales by track, album and artist.

Reports group by the stored names, so different tracks or albums that share a
name merge into one row, and the average order value averages invoice lines,
not invoices, as the store's reports always have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import strip_white_space
from .dimensions import join_dates


def _per_customer(fact: DataFrame) -> DataFrame:
    """The fact summed per customer key, combined map-side: one row per buying customer."""
    return fact.groupBy("customer_key").agg(
        F.sum("total_amount").alias("_spent"), F.count(F.lit(1)).alias("_lines"))


def spending_by_region(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Distinct buyers, total spent and average line amount per customer country.

    The fact is summed per customer before it meets the customer dimension,
    so each row of the join is one distinct buyer and the distinct count
    becomes a plain count.
    """
    cust = dim_customer.select("customer_key", F.col("country").alias("region"))
    return (
        _per_customer(fact).join(cust, "customer_key", "inner")
        .groupBy("region")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("number_of_customers"),
            F.sum("_spent").cast("decimal(20,2)").alias("total_spending"),
            F.sum("_lines").alias("_lines"),
        )
        .select("region", "number_of_customers", "total_spending",
                (F.col("total_spending").cast("double") / F.col("_lines")).alias("average_order_value"))
        .orderBy(F.col("total_spending").desc(), F.col("region").asc_nulls_first())
    )


def customer_share_by_region(spending: DataFrame) -> DataFrame:
    """Each region's percentage of all buyers.

    The input holds one row per country, so the total is a window over a
    handful of rows, not over the sales.
    """
    total = F.sum("number_of_customers").over(Window.partitionBy())
    return spending.select(
        "region", "number_of_customers",
        (F.lit(100.0) * F.col("number_of_customers") / total).alias("share_percent"),
    )


def _year_dates(dim_date: DataFrame, year: int) -> DataFrame:
    return dim_date.where(F.col("year") == F.lit(year)).select("date_key", "year")


def _sold_in_year(fact: DataFrame, dim_date: DataFrame, year: int, key: str) -> DataFrame:
    """Quantity and revenue per ``key`` over the fact rows dated in ``year``, combined map-side."""
    return (
        join_dates(fact, _year_dates(dim_date, year))
        .groupBy(key)
        .agg(F.sum("quantity").alias("_q"), F.sum("total_amount").alias("_r"))
    )


def track_sales(fact: DataFrame, dim_track: DataFrame, dim_date: DataFrame, year: int = 2023) -> DataFrame:
    """Quantity sold and revenue per track name in one year, highest revenue first."""
    tracks = dim_track.select("track_key", F.col("name").alias("track_name"))
    return (
        _sold_in_year(fact, dim_date, year, "track_key")
        .join(tracks, "track_key", "inner")
        .groupBy("track_name")
        .agg(F.sum("_q").cast("bigint").alias("quantity_sold"), F.sum("_r").cast("decimal(20,2)").alias("revenue"))
        .orderBy(F.col("revenue").desc(), F.col("track_name").asc_nulls_last())
    )


def top_tracks(fact: DataFrame, dim_track: DataFrame, dim_date: DataFrame, year: int = 2023, k: int = 20) -> DataFrame:
    """The first ``k`` rows of track_sales with their position; ties broken by name, NULL last."""
    top = track_sales(fact, dim_track, dim_date, year).limit(k)
    order = Window.orderBy(F.col("revenue").desc(), F.col("track_name").asc_nulls_last())
    return top.select(F.row_number().over(order).cast("int").alias("position"),
                      "track_name", "quantity_sold", "revenue").orderBy("position")


def album_sales(fact: DataFrame, dim_album: DataFrame, dim_date: DataFrame, year: int = 2023) -> DataFrame:
    """Quantity sold and revenue per album title in one year, highest revenue first."""
    albums = dim_album.select("album_key", F.col("title").alias("album_title"))
    return (
        _sold_in_year(fact, dim_date, year, "album_key")
        .join(albums, "album_key", "inner")
        .groupBy("album_title")
        .agg(F.sum("_q").cast("bigint").alias("quantity_sold"), F.sum("_r").cast("decimal(20,2)").alias("revenue"))
        .orderBy(F.col("revenue").desc(), F.col("album_title").asc_nulls_last())
    )


def artist_sales(
    fact: DataFrame, dim_album: DataFrame, dim_artist: DataFrame, dim_date: DataFrame,
    start_date: str = "2023-01-01", end_date: str = "2023-12-31",
) -> DataFrame:
    """Quantity sold and revenue per artist over an inclusive date range, reached through the album."""
    first, last = F.lit(start_date).cast("date"), F.lit(end_date).cast("date")
    dates = dim_date.where(F.col("date").between(first, last) & F.col("year").between(F.year(first), F.year(last)))
    albums = dim_album.select("album_key", "artist_key")
    artists = dim_artist.select("artist_key", F.col("name").alias("artist_name"))
    per_album = (
        join_dates(fact, dates.select("date_key", "year"))
        .groupBy("album_key")
        .agg(F.sum("quantity").alias("_q"), F.sum("total_amount").alias("_r"))
    )
    return (
        per_album.join(albums, "album_key", "inner").join(artists, "artist_key", "inner")
        .groupBy("artist_key", "artist_name")
        .agg(F.sum("_q").cast("bigint").alias("quantity_sold"),
             F.sum("_r").cast("decimal(20,2)").alias("revenue"))
        .orderBy(F.col("revenue").desc(), F.col("artist_key").asc())
    )


def employee_sales(fact: DataFrame, dim_employee: DataFrame) -> DataFrame:
    """Revenue, lines and distinct buyers per support employee, highest revenue first.

    The fact is aggregated by employee key before it meets the dimension, so
    the join sees one row per employee instead of one per sale.
    """
    per_key = (
        fact.where(F.col("employee_key").isNotNull())
        .groupBy("employee_key")
        .agg(F.sum("total_amount").alias("revenue"),
             F.count(F.lit(1)).cast("bigint").alias("lines"),
             F.count_distinct("customer_key").cast("bigint").alias("customers"))
    )
    emp = dim_employee.select("employee_key", "first_name", "last_name", "title")
    return (
        per_key.join(emp, "employee_key", "inner")
        .select("employee_key", "first_name", "last_name", "title", "revenue", "lines", "customers")
        .orderBy(F.col("revenue").desc(), F.col("employee_key").asc())
    )


def monthly_revenue(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue, quantity and lines per calendar month over the whole fact.

    The fact is first summed per date key (bounded by the calendar), then the
    days are rolled up to months.
    """
    per_day = fact.groupBy("date_key").agg(
        F.sum("total_amount").alias("_r"), F.sum("quantity").alias("_q"), F.count(F.lit(1)).alias("_n"))
    return (
        per_day.join(dim_date.select("date_key", "year", "month"), "date_key", "inner")
        .groupBy("year", "month")
        .agg(F.sum("_r").cast("decimal(20,2)").alias("revenue"),
             F.sum("_q").cast("bigint").alias("quantity_sold"),
             F.sum("_n").cast("bigint").alias("lines"))
        .orderBy("year", "month")
    )


def genre_share_by_year(fact: DataFrame, dim_genre: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue per year and genre name, and its percentage of the year's revenue.

    Genres of one name count as one; sales without a genre or a genre name form a group of their own,
    named NULL. The share is NULL where a year's revenue is 0. The fact is summed per date and genre
    key before it meets the dimensions.
    """
    sums = fact.groupBy("date_key", "genre_key").agg(F.sum("total_amount").alias("_amount"))
    found = (sums.join(dim_date.select("date_key", "year"), "date_key")
             .join(dim_genre.select("genre_key", F.col("name").alias("genre_name")), "genre_key", "left")
             .groupBy("year", "genre_name").agg(F.sum("_amount").cast("decimal(20,2)").alias("revenue")))
    year = F.sum("revenue").over(Window.partitionBy("year")).cast("double")
    return found.withColumn("share_percent", F.try_divide(100 * F.col("revenue").cast("double"), year))


def sales_by_country_and_year(fact: DataFrame, dim_customer: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Buyers, quantity and revenue per country as stored, NULL being one group, and year.

    The fact is summed per customer and year first, so every row that meets the customers is one buyer.
    """
    per_buyer = join_dates(fact, dim_date.select("date_key", "year")).groupBy("customer_key", "year").agg(
        F.sum("quantity").alias("_q"), F.sum("total_amount").alias("_r"))
    return (per_buyer.join(dim_customer.select("customer_key", "country"), "customer_key").groupBy("country", "year")
            .agg(F.count("*").alias("customers"), F.sum("_q").cast("bigint").alias("quantity_sold"),
                 F.sum("_r").cast("decimal(20,2)").alias("revenue")))


def sales_by_version(versions: dict[int, dict[str, DataFrame]]) -> DataFrame:
    """Lines and revenue per year of sale, as each of several versions of the warehouse has them."""
    found = None
    for version, w in versions.items():
        sums = _per_day(w["fact_sales"]).join(w["dim_date"].select("date_key", "year"), "date_key").groupBy("year").agg(
            F.sum("_lines").alias("line_count"), F.sum("_amount").cast("decimal(20,2)").alias("revenue"))
        rows = sums.select(F.lit(version).alias("version"), "year", "line_count", "revenue")
        found = rows if found is None else found.unionByName(rows)
    return found


def _per_day(fact: DataFrame) -> DataFrame:
    return fact.groupBy("date_key").agg(F.count("*").alias("_lines"), F.sum("total_amount").alias("_amount"))


def customer_retention(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """How many customers of each starting month buy in later months, and for how much.

    The fact is summed once, per customer and month. A customer's months, at most as many as the calendar
    has, then lie side by side, so the starting month needs no second pass.
    """
    months = dim_date.select("date_key", "year", (F.col("year") * 12 + F.col("month") - 1).alias("_month"))
    monthly = join_dates(fact, months).groupBy("customer_key", "_month").agg(F.sum("total_amount").alias("_spent"))
    active = (monthly.groupBy("customer_key").agg(F.min("_month").alias("_start"), F.collect_list(F.struct("_month", "_spent")).alias("_months"))
              .select("_start", F.inline("_months"))
              .groupBy("_start", (F.col("_month") - F.col("_start")).cast("int").alias("months_since"))
              .agg(F.count("*").alias("active_customers"), F.sum("_spent").cast("decimal(20,2)").alias("revenue")))
    # one row per pair of months from here on
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("_start"))
    return active.withColumn("cohort_size", size).select(
        F.make_date(F.floor(F.col("_start") / 12).cast("int"), (F.col("_start") % 12 + 1).cast("int"), F.lit(1)).alias("cohort_month"),
        "months_since", "cohort_size", "active_customers",
        (F.lit(100.0) * F.col("active_customers") / F.col("cohort_size")).alias("retention_percent"), "revenue")


def composer_sales(fact: DataFrame, dim_track: DataFrame) -> DataFrame:
    """Tracks sold, quantity and revenue per composer; each composer of a track gets its sales in full.

    A track names its composers with commas, slashes or ampersands between them. Names are compared in lower
    case; tracks that name nobody form one row, named NULL. The fact is summed per track first.
    """
    per_track = fact.groupBy("track_key").agg(F.sum("quantity").alias("_q"), F.sum("total_amount").alias("_r"))
    names = F.array_distinct(F.filter(F.transform(F.split("composer", "[,/&]"), lambda x: F.lower(strip_white_space(x))), lambda x: x != ""))
    return (per_track.join(dim_track.select("track_key", "composer"), "track_key", "left")
            .select("_q", "_r", F.explode_outer(names).alias("composer")).groupBy("composer")
            .agg(F.count("*").alias("track_count"), F.sum("_q").cast("bigint").alias("quantity_sold"),
                 F.sum("_r").cast("decimal(20,2)").alias("revenue")))


def sales_all_levels(fact: DataFrame, dim_date: DataFrame, dim_customer: DataFrame, dim_genre: DataFrame) -> DataFrame:
    """Lines, buyers and revenue by month, quarter, year and in total, each with and without country and genre.

    The fact is summed per customer, month and genre. A customer's first such row of a year, for example, counts
    as one buyer of that year and the others as none, so buyers add up like lines do. A customer has one country.
    What is then left is one row per month, country and genre, and all levels are sums of these few rows.
    """
    time = ["year", "quarter", "month"]
    keys = ["customer_key", *time, "genre_key"]
    # Most groups have few rows, so summing them before the shuffle would only take memory.
    sold = join_dates(fact, dim_date.select("date_key", *time)).select(*keys, "total_amount").repartition(*keys)
    monthly = (sold.groupBy(*keys).agg(F.count("*").alias("_lines"), F.sum("total_amount").alias("_amount"))
               .join(dim_genre.select("genre_key", F.col("name").alias("genre_name")), "genre_key", "left")
               .select("customer_key", *time, "genre_name", "_lines", "_amount").repartition("customer_key"))

    # The values of the customer's row before, ordered by time and by genre.
    orders = {"_plain": [*time, "genre_name"], "_genre": ["genre_name", *time]}
    for name, order in orders.items():
        before = Window.partitionBy("customer_key").orderBy(*order)
        monthly = monthly.withColumns({name: F.lag(F.lit(True)).over(before), **{f"{name}_{c}": F.lag(c).over(before) for c in order}})

    def first(name: str, depth: int) -> Column:
        """1 in the first row of a customer that has the same values in the first ``depth`` columns of an order."""
        same = F.col(name).isNotNull()
        for c in orders[name][:depth]:
            same &= F.col(f"{name}_{c}").eqNullSafe(F.col(c))
        return F.when(F.col("customer_key").isNull() | same, 0).otherwise(1)

    # Buyers by number of time columns, without genre and with it.
    plain = {f"_buyers_{n}": first("_plain", n) for n in range(len(time) + 1)}
    by_genre = {f"_genre_buyers_{n}": first("_genre", n + 1) for n in range(len(time) + 1)}
    buyers = {**plain, **by_genre}
    country = dim_customer.select(F.col("customer_key").alias("_key"), "country")
    few = (monthly.select("customer_key", *time, "genre_name", "_lines", "_amount", *[c.alias(n) for n, c in buyers.items()])
           .join(country, F.col("customer_key") == F.col("_key"), "left")
           .groupBy(*time, "genre_name", "country").agg(*[F.sum(c).alias(c) for c in ("_lines", "_amount", *buyers)]))
    sets = [[F.col(c) for c in (*time[:n], *more)] for n in range(len(time) + 1)
            for more in ([], ["genre_name"], ["country"], ["genre_name", "country"])]
    depth = F.lit(len(time)) - sum(F.grouping(c).cast("int") for c in time)
    with_genre = F.grouping("genre_name") == 0
    customers = F.element_at(F.array(*[F.when(with_genre, F.sum(g)).otherwise(F.sum(p)) for p, g in zip(plain, by_genre)]), depth + 1)
    levels = few.groupingSets(sets, *time, "genre_name", "country").agg(
        F.element_at(F.array(*[F.lit(n) for n in ("total", *time)]), depth + 1).alias("time_level"),
        (F.grouping("country") == 0).alias("by_country"), with_genre.alias("by_genre"), F.sum("_lines").cast("bigint").alias("line_count"),
        customers.cast("bigint").alias("customers"), F.sum("_amount").cast("decimal(20,2)").alias("revenue"))
    return levels.select("time_level", *time, "by_country", "country", "by_genre", "genre_name", "line_count", "customers", "revenue")
