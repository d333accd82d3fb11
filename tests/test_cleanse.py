"""Cleansing and repair rules on small tables built in the test, odd rows included."""

from pyspark.sql import functions as F

from starforge.operators import cleanse, quality
from starforge.session import new_work_dir


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*(cols or df.columns)).collect()),
                  key=lambda r: tuple((v is not None, v if v is not None else 0) for v in r))


def test_dedupe_survivor_does_not_depend_on_order(spark):
    data = [(1, 5, "b"), (1, 5, None), (1, 3, "z"), (2, 1, "a"), (2, 1, "a")]
    a = spark.createDataFrame(data, "k long, x long, s string")
    b = spark.createDataFrame(list(reversed(data)), "k long, x long, s string").repartition(3)
    assert rows(cleanse.dedupe_by_key(a, ["k"])) == rows(cleanse.dedupe_by_key(b, ["k"])) == [(1, 3, "z"), (2, 1, "a")]


def test_stored_tables_are_deduplicated_without_shuffling_their_unique_rows(spark):
    given = [(1, "b", 2), (1, "b", 1), (1, None, 9), (2, "x", 1), (None, "n", 2), (None, "m", 3), (3, "y", 1), (3, "y", 1)]
    path = f"{new_work_dir(spark, 'given')}"
    spark.createDataFrame(given, "artist_id long, name string, extra long").write.parquet(path)
    df = spark.read.parquet(path)
    found = cleanse.dedupe_stored({"artist": df})["artist"]
    assert rows(found) == rows(cleanse.dedupe_by_key(df, ["artist_id"])) and found.count() == 4
    # one scan for the unique rows, which reads no more than what is asked for
    plan = found.select("artist_id")._jdf.queryExecution().executedPlan().toString()
    assert any(line.rstrip().endswith("struct<artist_id:bigint>") for line in plan.splitlines() if "given-" in line)


def test_dedupe_nulls_sort_first(spark):
    df = spark.createDataFrame([(1, None, "b"), (1, "a", "a")], "k long, a string, b string")
    assert rows(cleanse.dedupe_by_key(df, ["k"])) == [(1, None, "b")]


def test_fill_required_text_only(spark):
    df = spark.createDataFrame([(1, None, None), (2, "", 5)], "id long, name string, ms int")
    out = cleanse.fill_required(df, ["name"])
    assert rows(out) == [(1, "Unknown", None), (2, "", 5)]
    assert rows(cleanse.fill_required(df, ["name"], defaults={"ms": 0})) == [(1, "Unknown", 0), (2, "", 5)]


def test_drop_orphans_keeps_null_references(spark):
    emp = spark.createDataFrame([(1, "Head")], "employee_id long, last_name string")
    cust = spark.createDataFrame([(10, 1), (11, 99), (12, None)], "customer_id long, support_rep_id long")
    kept = cleanse.keep_referenced(cust, [("support_rep_id", emp, "employee_id")])
    assert rows(kept) == [(10, 1), (12, None)]


def test_trim_keeps_tab(spark):
    df = spark.createDataFrame([(1, " \tx")], "id long, name string")
    assert rows(cleanse.trim_strings(df, ["name"])) == [(1, "\tx")]


def test_ranges_keep_nulls_and_audit_counts_negatives_only(spark):
    df = spark.createDataFrame([(1, 1), (2, 0), (3, -1), (4, None)], "invoice_line_id long, quantity int")
    kept = cleanse.drop_out_of_range(df, [("quantity", ">", 0)])
    assert rows(kept, "invoice_line_id") == [(1,), (4,)]
    neg = quality.audit_negatives({"invoice_line": df}, {"invoice_line": ["quantity"]}).collect()
    assert [(r.column_name, r.negatives) for r in neg] == [("quantity", 1)]


def test_standardize_countries_and_check(spark):
    df = spark.createDataFrame([(1, "US"), (2, "GB"), (3, "UK"), (4, "us"), (5, None), (6, "USA "), (7, " US")],
                               "customer_id long, country string")
    exact = cleanse.standardize_countries(df)
    assert rows(exact) == [(1, "USA"), (2, "UK"), (3, "UK"), (4, "us"), (5, None), (6, "USA "), (7, " US")]
    assert quality.verify_standard_values(exact).count() == 0
    loose = cleanse.standardize_countries(df, collation="lcase_rtrim")
    assert rows(loose) == [(1, "USA"), (2, "UK"), (3, "UK"), (4, "USA"), (5, None), (6, "USA"), (7, " US")]


def test_merge_duplicates_matches_nulls(spark):
    df = spark.createDataFrame([(1, "A"), (2, "A"), (3, None), (4, None), (5, "B")], "artist_id long, name string")
    kept, id_map = cleanse.merge_duplicates(df, "artist", "artist_id")
    assert rows(kept, "artist_id") == [(1,), (3,), (5,)]
    assert rows(id_map) == [("artist", 2, 1), ("artist", 4, 3)]
    q6 = quality.audit_redundant_rows({"artist": df}).collect()[0]
    assert (q6.redundant_groups, q6.redundant_rows) == (2, 4)


def test_repoint_collapses_pairs(spark):
    id_map = spark.createDataFrame([("playlist", 2, 1)], "table_name string, old_id long, keep_id long")
    pt = spark.createDataFrame([(1, 7), (2, 7), (2, 8), (None, 9)], "playlist_id long, track_id long")
    out = cleanse.repoint_foreign_keys(pt, "playlist_id", id_map).distinct()
    assert rows(out) == [(None, 9), (1, 7), (1, 8)]


def test_clamp_future_dates(spark):
    df = spark.createDataFrame([(1, "2020-05-01 10:00:00"), (2, "2030-01-01 00:00:00"), (3, None)],
                               "invoice_id long, d string").select(
        "invoice_id", F.col("d").cast("timestamp_ntz").alias("invoice_date"))
    out = cleanse.clamp_future_dates(df, "invoice_date", "2026-01-01 00:00:00")
    got = [(r.invoice_id, r.invoice_date and r.invoice_date.isoformat(sep=" ")) for r in out.orderBy("invoice_id").collect()]
    assert got == [(1, "2020-05-01 10:00:00"), (2, "2026-01-01 00:00:00"), (3, None)]


def test_track_out_of_range_takes_its_lines_along(spark):
    """A track of duration 0 goes, and the second orphan pass removes its lines."""
    from starforge import model
    s = model.SOURCE_TABLES
    empty = {n: spark.createDataFrame([], s[n].schema) for n in s}
    t = dict(empty)
    t["media_type"] = spark.createDataFrame([(1, "MP3")], s["media_type"].schema)
    t["track"] = spark.createDataFrame(
        [(1, "Zero", None, 1, None, None, 0, None, None), (2, "Fine", None, 1, None, None, 1000, None, None)],
        s["track"].schema)
    t["invoice_line"] = spark.createDataFrame([(10, None, 1, None, 1), (11, None, 2, None, 1)], s["invoice_line"].schema)
    out = cleanse.cleanse_tables(t)
    assert rows(out["track"], "track_id") == [(2,)]
    assert rows(out["invoice_line"], "invoice_line_id") == [(11,)]
