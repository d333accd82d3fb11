"""Declared-schema reads, the versioned store and the approximate distinct count."""

import pytest
from pyspark.sql import functions as F

from starforge import model
from starforge.operators.keys import assign_surrogate_keys
from starforge.plans import jobs
from starforge.session import saved, unsorted_parts
from starforge.sources.tables import SchemaMismatch, conform


def test_conform_widens_and_refuses(spark):
    ok = spark.createDataFrame([(1, "A", 7)], "artist_id int, name string, extra long")
    out = conform(ok, model.ARTIST)
    assert out.columns == ["artist_id", "name"] and dict(out.dtypes)["artist_id"] == "bigint"
    with pytest.raises(SchemaMismatch, match="artist.*name"):
        conform(spark.createDataFrame([(1,)], "artist_id long"), model.ARTIST)
    with pytest.raises(SchemaMismatch, match="track.*unit_price"):
        bad = spark.createDataFrame([], model.TRACK.schema).withColumn("unit_price", F.lit(1.5))
        conform(bad, model.TRACK)
    renamed = spark.createDataFrame([(1, "A")], "id long, label string")
    assert conform(renamed, model.ARTIST, {"artist_id": "id", "name": "label"}).first() == (1, "A")


def test_parts_of_a_split_table_are_written_side_by_side(spark):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    with unsorted_parts(spark, ["part"]):
        assert int(spark.conf.get(name)) > 1
    assert spark.conf.get(name) == before
    rows = spark.range(200).withColumn("part", F.col("id") % 40)  # more parts than open files
    assert sorted(tuple(r) for r in saved(rows, "t-split", ["part"]).collect()) == [(i, i % 40) for i in range(200)]


def test_approx_customers_within_five_percent(spark, sf001):
    exact = {r.region: r.number_of_customers for r in jobs.spending_by_region(spark, sf001).collect()}
    approx = {r.region: r.approx_customers for r in jobs.approx_customers_by_region(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for region, n in exact.items():
        assert abs(approx[region] - n) <= 0.05 * n


def test_a_small_table_is_numbered_in_one_task(spark):
    keyed = assign_surrogate_keys(spark.range(100, 0, -1).repartition(8), "id", "key", high_water=7)
    assert len(keyed.frame.inputFiles()) == 1
    assert [(r.id, r.key) for r in keyed.frame.orderBy("id").collect()] == [(i, i + 7) for i in range(1, 101)]
