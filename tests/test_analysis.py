"""Teams, baskets, cohorts, filter values and load accounts: worked answers, laws and reference SQL."""

import itertools
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from builders import customer, employee, invoice, line, money, tables, track
from comparing import assert_same_rows, duck

from starforge.operators import attributes, baskets, hierarchy, reconcile, reports
from starforge.plans import analysis
from starforge.plans.analysis_sql import ANALYSIS_SQL


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_analyses_match_reference_sql(spark, sf001, odd, scale):
    folder = {"sf0.01": sf001, "odd": odd}[scale]
    con = duck(folder)
    for name, sql in ANALYSIS_SQL.items():
        df = getattr(analysis, name)(spark, folder)
        expected = con.execute(sql)
        assert df.columns == [d[0] for d in expected.description]
        assert_same_rows(df.collect(), expected.fetchall(), name)


def teams(spark, rows):
    staff = spark.createDataFrame([(i, up, 1, money(i)) for i, up in rows], "id long, up long, size long, sold decimal(20,2)")
    return {r.id: (r["size"], int(r.sold)) for r in hierarchy.team_sums(staff, "id", "up", ["size", "sold"]).collect()}


def test_a_line_of_a_thousand_managers(spark):
    found = teams(spark, [(i, i - 1 or None) for i in range(1, 1001)])
    assert found == {i: (1001 - i, sum(range(i, 1001))) for i in range(1, 1001)}


def test_loops_are_one_team_and_missing_managers_end_the_line(spark):
    # 1 and 2 and 3 in a loop, 4 below 3, 5 reports to itself with 6 below, 7 to nobody known, 8 below 7
    found = teams(spark, [(1, 2), (2, 3), (3, 1), (4, 3), (5, 5), (6, 5), (7, -1), (8, 7), (9, None)])
    assert found == {1: (4, 10), 2: (4, 10), 3: (4, 10), 4: (1, 4), 5: (2, 11), 6: (1, 6), 7: (2, 15), 8: (1, 8), 9: (1, 9)}
    assert teams(spark, [(9, None)]) == {9: (1, 9)}


def test_partners_equal_counting_all_pairs_also_in_large_baskets(spark):
    rng = random.Random(1)
    held = {b: {rng.randint(1, 30) for _ in range(rng.randint(1, 6))} for b in range(200)} | {999: set(range(300))}
    rows = [(b, i) for b, items in held.items() for i in items for _ in range(rng.randint(1, 2))] + [(None, 1), (5, None)]
    shared = Counter(pair for items in held.values() for pair in itertools.permutations(items, 2))
    partners = defaultdict(list)
    for (a, b), n in shared.items():
        partners[a].append((-n, b))
    want = {(a, p + 1, b, -n) for a, others in partners.items() for p, (n, b) in enumerate(sorted(others)[:4])}
    found = baskets.bought_together(spark.createDataFrame(rows, "basket long, item long"), "basket", "item", 4)
    assert set(map(tuple, found.collect())) == want


def test_cohorts_count_calendar_months_and_keep_all_revenue(spark):
    dates = spark.createDataFrame([(1, 2023, 1), (2, 2023, 2), (3, 2024, 1)], "date_key long, year int, month int")  # 31 January, 1 February, a year on
    fact = spark.createDataFrame([(1, 1, money(5)), (1, 2, money(3)), (1, 2, money(1)), (2, 1, money(2)), (2, 3, money(4)), (3, 2, money(7))],
                                 "customer_key long, date_key long, total_amount decimal(10,2)")
    found = {(str(r.cohort_month), r.months_since): tuple(r)[2:] for r in reports.customer_retention(fact, dates).collect()}
    assert found == {
        ("2023-01-01", 0): (2, 2, 100.0, Decimal("7.00")), ("2023-01-01", 1): (2, 1, 50.0, Decimal("4.00")),
        ("2023-01-01", 12): (2, 1, 50.0, Decimal("4.00")), ("2023-02-01", 0): (1, 1, 100.0, Decimal("7.00"))}


def small_source(spark):
    return tables(
        spark, artist=[(1, "Band")], genre=[(1, "Rock")], media_type=[(1, "MP3")], album=[(1, "", 1)],
        track=[track(1, album=1), track(2, name=None)], employee=[employee(1)],
        store_customer=[customer(1, "USA", 1), customer(2, None)],
        invoice=[invoice(1, 1, "2023-01-05 10:00:00"), invoice(1, 2, "2024-01-05 10:00:00"), invoice(2, 9), invoice(3, 2, "2024-05-05 10:00:00")],
        invoice_line=[line(1, 1, 1, 3), line(1, 1, 1, 3), line(1, 3, 1, 5), line(2, 8, 1), line(3, 1, 7), line(4, 2, 1), line(4, 2, 1),
                      line(5, 3, 2, 2, 3), line(6, 1, 2), line(None, 1, 1)])


def test_every_line_has_one_outcome_and_loaded_ones_are_the_fact(spark):
    t = small_source(spark)
    lines = reconcile.classify_lines(t["invoice_line"], t["invoice"], t["track"], t["store_customer"])
    found = {(r.year, r.outcome): (r.line_count, r.amount) for r in reconcile.outcome_report(lines).collect()}
    assert found == {
        (2023, "loaded"): (2, Decimal("4.00")), (2024, "loaded"): (1, Decimal("6.00")), (2023, "repeated"): (2, Decimal("4.00")),
        (2024, "repeated"): (1, Decimal("5.00")), (None, "no invoice"): (1, Decimal("1.00")), (2023, "no track"): (1, Decimal("1.00")),
        (2023, "no customer"): (1, Decimal("1.00")), (2023, "no line id"): (1, Decimal("1.00"))}
    assert sum(n for n, _ in found.values()) == t["invoice_line"].count()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_lines_with_an_id_of_their_own_are_not_compared(spark):
    t = small_source(spark)
    plan = optimized(reconcile.classify_lines(t["invoice_line"], t["invoice"], t["track"], t["store_customer"]))
    assert "LeftSemi" in plan[plan.index("Window ["):], "all lines are sorted by id"


def test_sales_are_summed_before_they_are_repeated_per_dimension(spark):
    keys = ["date_key", "customer_key", "employee_key", "track_key", "album_key", "genre_key", "media_type_key"]
    rows = [(1, 1, 5, 1, 7, 2, 1, money(2)), (1, 2, 5, 1, 7, 2, 1, money(3)), (2, 1, 6, 3, 7, None, 1, money(4))]
    sums = attributes.key_sums(spark.createDataFrame(rows, ", ".join(f"{k} long" for k in keys) + ", total_amount decimal(10,2)"))
    found = {(r.dimension, r.key): (r.n, r.total) for r in sums.collect()}
    assert found["dim_album", 7] == (3, 9) and found["dim_genre", None] == (1, 4) and found["dim_customer", 1] == (2, 6)
    assert found["dim_track", 1] == (2, 5) and found["dim_employee", 5] == (2, 5) and len(found) == 12
    plan = optimized(sums)
    assert all("Aggregate [" in below for below in plan.split("Generate ")[1:])


def test_invoices_that_differ_from_their_lines_are_listed(spark):
    t = tables(spark, invoice=[invoice(1, 1, total=5), invoice(2, 1, total=4), invoice(3, 2, total=0), invoice(4, 2, total=7), invoice(5, 3, total=None)],
               invoice_line=[line(1, 1, 1, 2, 2), line(2, 1, 9, 1), line(3, 2, 1, 3), line(4, 8, 1, 0), line(5, None, 1, 2), line(6, 5, 1, -1)])
    found = reconcile.billing_differences(t["invoice"], t["invoice_line"]).collect()
    assert {r.invoice_id: (r.customer_id, r.billed_total, r.line_count, r.line_total, r.difference) for r in found} == {
        2: (1, 4, 1, 3, 1), 4: (2, 7, 0, 0, 7), 8: (None, None, 1, 0, 0), None: (None, None, 1, 2, -2), 5: (3, None, 1, -1, 1)}


def test_every_composer_of_a_track_counts_once_in_any_spelling(spark):
    names = ["Ann Lee, Bo", " BO /ann lee& bo", None, " , /", "Cy"]  # invented
    dim = spark.createDataFrame(list(enumerate(names)), "track_key long, composer string")
    fact = spark.createDataFrame([(0, 1, money(2)), (0, 1, money(3)), (1, 2, money(4)), (2, 1, money(1)), (3, 1, money(1))],
                                 "track_key long, quantity int, total_amount decimal(10,2)")
    assert {tuple(r) for r in reports.composer_sales(fact, dim).collect()} == {
        ("ann lee", 2, 4, Decimal("9.00")), ("bo", 2, 4, Decimal("9.00")), (None, 2, 2, Decimal("2.00"))}


def test_all_sixteen_levels_add_up_to_the_fact(spark):
    dates = spark.createDataFrame([(1, 2023, 1, 2), (2, 2023, 1, 3), (3, 2024, 4, 12)], "date_key long, year int, quarter int, month int")
    buyers = spark.createDataFrame([(1, "USA"), (2, None), (3, "USA")], "customer_key long, country string")
    genres = spark.createDataFrame([(1, "Rock"), (2, "Rock"), (3, None)], "genre_key long, name string")
    fact = spark.createDataFrame([(1, 1, 1, money(1)), (1, 2, 2, money(2)), (2, 3, None, money(4)), (3, 1, 3, money(8)), (1, 3, 1, money(16))],
                                 "customer_key long, date_key long, genre_key long, total_amount decimal(10,2)")
    found = [r.asDict() for r in reports.sales_all_levels(fact, dates, buyers, genres).collect()]
    sums = defaultdict(lambda: (0, 0))
    for r in found:
        way = r["time_level"], r["by_country"], r["by_genre"]
        sums[way] = sums[way][0] + r["line_count"], sums[way][1] + r["revenue"]
    assert len(sums) == 16 and set(sums.values()) == {(5, Decimal("31.00"))}
    years = {(r["year"], r["country"], r["genre_name"]): (r["customers"], r["line_count"]) for r in found
             if r["time_level"] == "year" and r["by_country"] and r["by_genre"]}
    assert years == {(2023, "USA", "Rock"): (1, 2), (2023, "USA", None): (1, 1), (2024, None, None): (1, 1), (2024, "USA", "Rock"): (1, 1)}
    assert [r["customers"] for r in found if (r["time_level"], r["by_country"], r["by_genre"]) == ("total", False, False)] == [3]


def test_levels_are_not_summed_per_customer(spark):
    rows = [(1, 1, 1, money(1))]
    fact = spark.createDataFrame(rows, "customer_key long, date_key long, genre_key long, total_amount decimal(10,2)")
    dates = spark.createDataFrame([(1, 2023, 1, 2)], "date_key long, year int, quarter int, month int")
    found = reports.sales_all_levels(fact, dates, spark.createDataFrame([(1, "USA")], "customer_key long, country string"),
                                     spark.createDataFrame([(1, "Rock")], "genre_key long, name string"))
    expand = [x for x in optimized(found).splitlines() if "Expand [" in x]
    assert expand and not any("customer_key" in x for x in expand)
