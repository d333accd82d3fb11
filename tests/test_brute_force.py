"""Jobs without reference SQL, checked by brute force or by round trip."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starforge import model
from starforge.operators import olap
from starforge.plans import jobs
from starforge.session import new_work_dir
from starforge.sources import csv as csv_io


def py_title(s):
    return s.strip().title() if s else None


def py_email(s):
    if not s:
        return None
    t = s.strip().lower()
    return t if re.match(r"[^@]+@[^@]+\.[^@]+", t) else None


@pytest.mark.parametrize("job,table", [("staged_customer", "store_customer"), ("staged_employee", "employee"),
                                       ("staged_track", "track"), ("staged_invoice", "invoice")])
def test_staged_tables_match_python(spark, sf001, job, table):
    raw = pq.read_table(f"{sf001}/{table}.parquet").to_pylist()
    titled, emails = set(model.STAGE_TITLE[table]), set(model.STAGE_EMAIL.get(table, []))
    expected = []
    for row in raw:
        expected.append(tuple(py_title(v) if c in titled else py_email(v) if c in emails else v
                              for c, v in row.items()))
    got = [tuple(r) for r in getattr(jobs, job)(spark, sf001).collect()]
    assert sorted(got, key=_key) == sorted(expected, key=_key)


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def test_profile_matches_file_metadata(spark, sf001):
    rows = jobs.profile_tables(spark, sf001).collect()
    for name, spec in model.SOURCE_TABLES.items():
        meta = pq.ParquetFile(f"{sf001}/{name}.parquet").metadata
        mine = [r for r in rows if r.table_name == name]
        assert [r.column_name for r in mine] == spec.column_names
        assert {r.row_count for r in mine} == {meta.num_rows}
    dims = jobs.profile_tables(spark, sf001, prefix="play").select("table_name").distinct().collect()
    assert sorted(r.table_name for r in dims) == ["playlist", "playlist_track"]


def test_cube_csv_round_trip(spark):
    cube = spark.createDataFrame(
        [(2023, 1, 1, 2, "Rock", "MP3", "Band", "3.50"), (2023, 1, 1, 3, "Jazz", "MP3", "Trio", "1.25"),
         (2023, 1, 1, 3, "Rock", "MP3", "Band", "2.00")],
        "year int, quarter int, month int, day int, genre_name string, media_type_name string, "
        "artist_name string, total_amount string").withColumn("total_amount", F.col("total_amount").cast("decimal(20,2)"))
    path = new_work_dir(spark, "t-cube-csv")
    csv_io.write_cube_csv(cube, path, [("Rock", "MP3", "Band"), ("Jazz", "MP3", "Trio")])
    back = csv_io.read_csv(spark, path)
    cells = {}
    for r in back.collect():
        for label in back.columns[4:]:
            value = float(r[label])
            if value:
                cells[(int(r.day), label)] = value
    assert cells == {(2, "Rock | MP3 | Band"): 3.5, (3, "Jazz | MP3 | Trio"): 1.25, (3, "Rock | MP3 | Band"): 2.0}
    assert olap.member_labels([("Rock", "MP3", "Band")]) == ["Rock | MP3 | Band"]
