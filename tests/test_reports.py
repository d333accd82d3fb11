"""Worked answers for the sales reports over a few made-up sales, and the laws of a cube session."""

from decimal import Decimal as D

import pytest
from builders import  tables

from starforge.operators import quality, reports
from starforge.plans import jobs


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_missing_required_values_are_counted(spark):
    given = tables(spark, album=[(1, None, 1), (2, "EP", None), (3, "", 1)])
    counts = {(r.table_name, r.column_name): r.null_count for r in quality.audit_nulls({"album": given["album"]}).collect()}
    assert counts == {("album", "album_id"): 0, ("album", "title"): 1, ("album", "artist_id"): 1}


def test_results_of_a_cube_session_agree(spark, sf001):
    found = jobs.cube_session_results(spark, sf001).collect()

    def total(operation: str, months: range = range(1, 13)) -> D:
        return sum(r.total_amount for r in found if r.operation == operation and r.genre_name in ("Rock", None) and (r.month or 1) in months)

    assert total("dice") == total("drill_down", range(1, 7)) > 0
    # the slice comes from the cube, which leaves out sales without an artist's name
    assert 0 < total("slice") <= total("drill_down") < total("roll_up")
