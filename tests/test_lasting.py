"""What stays in place between runs: published tables, exports, and reports over them."""

import pytest
from builders import customer, employee, invoice, tables, track
from pyspark.sql import functions as F

from starforge.operators import olap, reports
from starforge.session import new_work_dir
from starforge.sources import csv as csv_io
from starforge.sources import fs


def store_tables(spark, lines):
    return tables(
        spark, artist=[(1, "Band")], genre=[(1, "Rock"), (2, "Rock"), (3, None)], media_type=[(1, "MP3")], album=[(1, "LP", 1)],
        track=[track(1, album=1, genre=1, name="A"), track(2, album=1, genre=2, name="B"), track(3, album=1, genre=3, name="C")],
        employee=[employee(1)], store_customer=[customer(1, "USA", 1), customer(2, "France", 1)],
        invoice=[invoice(1, 1, "2023-01-05 10:00:00"), invoice(2, 2, "2024-01-06 10:00:00")], invoice_line=lines)


def test_long_cube_file_equals_the_cube(spark):
    cube = spark.createDataFrame(
        [(2023, 1, 1, 2, "Rock", "MP3", "", 3), (2023, 1, 1, 3, "Jazz", "MP3", "Say \"hi\", now", 1)],
        "year int, quarter int, month int, day int, genre_name string, media_type_name string, artist_name string, total_amount int")
    path = new_work_dir(spark, "t-cube")
    csv_io.write_cube_csv(cube, path)
    assert sorted(csv_io.read_csv(spark, path, cube.schema).collect()) == sorted(cube.collect())


def test_csv_keeps_empty_text_apart_from_null(spark):
    df = spark.createDataFrame([(1, ""), (2, None), (3, '""'), (4, " a ")], "id int, t string")
    path = new_work_dir(spark, "t-csv")
    csv_io.write_csv(df, path, ["id"])
    assert sorted(csv_io.read_csv(spark, path, df.schema).collect()) == sorted(df.collect())


def test_labels_stay_apart_when_only_case_differs():
    labels = olap.member_labels([("R", "M", "Band"), ("R", "M", "BAND"), ("R", "M", "Band (2)")])
    assert len({x.lower() for x in labels}) == 3


def test_orphans_are_counted_by_row(spark):
    from starforge.operators.quality import orphan_count

    child = spark.createDataFrame([(1,), (7,), (7,), (None,)], "k long")
    assert orphan_count(child, "k", spark.range(3).withColumnRenamed("id", "k"), "k").first()[0] == 2
    assert orphan_count(child.where(F.lit(False)), "k", child, "k").first()[0] == 0
