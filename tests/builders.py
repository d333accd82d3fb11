"""Small source tables built in the tests; every table not given is empty.

Names, addresses and e-mails here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from starforge import model


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def tables(spark, **given) -> dict:
    s = model.SOURCE_TABLES
    return {n: spark.createDataFrame(given.get(n, []), s[n].schema) for n in s}


def customer(cid, country="USA", rep=None, first="Ann", last="Lee"):
    return (cid, first, last, None, None, None, None, country, None, None, None, "a@b.c", rep)


def employee(eid, first="Eve", last="Ray", boss=None):
    return (eid, last, first, "Clerk", boss, None, None, None, None, None, None, None, None, None, None)


def track(tid, album=None, media=1, genre=1, name="Song", ms=1000, price=0.99):
    return (tid, name, album, media, genre, None, ms, None, money(price))


def invoice(iid, cid, when="2023-02-01 10:00:00", total=1):
    return (iid, cid, ts(when), None, None, None, None, None, money(total))


def line(lid, iid, tid, price=1, qty=1):
    return (lid, iid, tid, money(price), qty)
