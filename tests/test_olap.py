"""Reports, ad-hoc queries and cube operations on a warehouse built in the test."""


import pytest
from pyspark.sql import functions as F

from starforge.operators import olap, reshape

from builders import  tables


def test_wide_cube_keeps_members_whose_labels_read_alike(spark):
    cube = spark.createDataFrame(
        [(2023, 1, 1, 1, "A | B", "C", "D", 1), (2023, 1, 1, 1, "A", "B | C", "D", 2)],
        "year int, quarter int, month int, day int, genre_name string, media_type_name string, "
        "artist_name string, total_amount int").withColumn("total_amount", F.col("total_amount").cast("decimal(20,2)"))
    wide = olap.wide_cube(cube, [("A | B", "C", "D"), ("A", "B | C", "D")])
    assert wide.columns[4:] == ["A | B | C | D", "A | B | C | D (2)"]
    row = wide.first()
    assert (float(row[4]), float(row[5])) == (1.0, 2.0)
