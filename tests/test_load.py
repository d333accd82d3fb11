"""Surrogate keys and the warehouse loads: dense keys, insert-only reruns, reset, refresh and failures."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from starforge.operators.keys import surrogate_keys, with_surrogate_keys

from builders import customer, employee, invoice, line, tables, track


def test_keys_equal_a_global_rank_for_any_partitioning(spark):
    ids = spark.range(0, 5000).select(((F.col("id") * 7919) % 100003 - 50000).alias("nk")).distinct()
    expected = ids.select("nk", F.row_number().over(Window.orderBy("nk")).alias("k"))
    for parts in (1, 3, 16):
        got = with_surrogate_keys(ids.repartition(5), "nk", "k", partitions=parts)
        assert sorted(got.select("nk", "k").collect()) == sorted(expected.collect())


def test_keys_start_after_high_water_and_share_repeats(spark):
    df = spark.createDataFrame([(5,), (3,), (5,), (None,), (9,)], "customer_id long")
    got = sorted(tuple(r) for r in surrogate_keys(df, "customer_id", "customer_key", 10).collect())
    assert got == [(3, 11), (5, 12), (9, 13)]


def small_source(spark, n_artists=3):
    return tables(
        spark,
        artist=[(i, f"Artist {i}") for i in range(1, n_artists + 1)],
        genre=[(1, "Rock"), (2, "Jazz")],
        media_type=[(1, "MP3")],
        album=[(1, "First", 1), (2, "Second", 99)],
        track=[track(1, album=1), track(2, album=2, genre=2), track(3, album=None)],
        employee=[employee(1)],
        store_customer=[customer(1, rep=1), customer(2, rep=None)],
        invoice=[invoice(1, 1, "2023-03-31 09:00:00"), invoice(2, 1, "2023-03-31 18:00:00"),
                 invoice(3, 2, "2023-04-01 12:00:00")],
        invoice_line=[line(1, 1, 1, 1, 2), line(2, 1, 2, 3, 1), line(3, 2, 3), line(4, 3, 77), line(5, 99, 1)],
    )
