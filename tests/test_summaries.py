"""Tables of sums and sketches kept beside the warehouse follow its loads."""

import datetime as dt
from collections import defaultdict

from builders import customer, invoice, tables, track

from starforge.operators.dimensions import FACT
from starforge.operators.olap import CUBE_LEVELS
from starforge.plans import buyers, cube


def source(spark, lines):
    return tables(
        spark, artist=[(1, "Band"), (2, None)], genre=[(1, "Rock")], media_type=[(1, "MP3")], album=[(1, "LP", 1), (2, "EP", 2)],
        track=[track(1, album=1), track(2, album=2), track(3)], store_customer=[customer(1)],
        invoice=[invoice(1, 1, "2023-01-05 10:00:00"), invoice(2, 1, "2024-01-06 10:00:00")], invoice_line=lines)


def test_buyers_of_any_period_are_within_five_percent(spark, sf001):
    from starforge.plans import jobs

    w = jobs.warehouse(spark, sf001)
    rows = (w[FACT].join(w["dim_customer"], "customer_key").join(w["dim_date"].select("date_key", "date"), "date_key")
            .select("country", "date", "customer_key").distinct().collect())
    bought, dates = defaultdict(set), {r.date for r in w["dim_date"].collect()}
    for r in rows:
        bought[r.country, r.date].add(r.customer_key)
    for days in (1, 30, 45):
        found = {(r.region, r.date): r.active_customers for r in jobs.active_customers(spark, sf001, days).collect()}
        exact = defaultdict(set)
        for (country, day), customers in bought.items():
            for n in range(days):
                if (after := day + dt.timedelta(n)) in dates:
                    exact[country, after] |= customers
        assert found.keys() == exact.keys() and all(abs(found[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())
    version = jobs._built(spark, sf001).manifest().version
    assert buyers.refresh_buyers(jobs._built(spark, sf001)).count() and jobs._built(spark, sf001).manifest().version == version
