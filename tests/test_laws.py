"""Laws of the cleansing, repair and load jobs on the small tables with nulls, repeats and repeated keys."""

import pytest
from pyspark.sql import functions as F

from starforge import model
from starforge.operators import cleanse, quality
from starforge.plans import jobs
from starforge.sources.tables import read_tables, row_counts


@pytest.fixture(scope="module")
def raw(spark, odd):
    return read_tables(spark, odd)


@pytest.fixture(scope="module")
def cleaned(spark, raw):
    out = cleanse.cleanse_tables(raw)
    return {n: df.cache() for n, df in out.items()}


def test_cleansed_tables_pass_the_checks(raw, cleaned):
    assert quality.verify_orphans(cleaned).count() == 0
    assert quality.verify_whitespace(cleaned).count() == 0
    assert quality.verify_ranges(cleaned).count() == 0
    assert quality.verify_standard_values(cleaned["store_customer"]).count() == 0
    assert quality.audit_duplicate_keys(cleaned).count() == 0
    left = quality.verify_required(cleaned).collect()
    album_null = {r.album_id for r in cleaned["album"].where(F.col("artist_id").isNull()).collect()}
    track_null = {r.track_id for r in cleaned["track"].where(F.col("media_type_id").isNull()).collect()}
    for r in left:
        assert (r.table_name == "album" and r.row_id in album_null) or \
               (r.table_name == "track" and r.row_id in track_null), r
    counts = {(r.check_name, r.table_name): r.violations for r in quality.cleanse_verification(cleaned).collect()}
    assert len(counts) == 28
    assert all(v == 0 for (check, _), v in counts.items() if check != "required")


def test_cleansing_is_idempotent_and_never_adds_rows(raw, cleaned):
    before = {r.table_name: r.row_count for r in row_counts(raw).collect()}
    once = {r.table_name: r.row_count for r in row_counts(cleaned).collect()}
    twice = {r.table_name: r.row_count for r in row_counts(cleanse.cleanse_tables(cleaned)).collect()}
    assert once == twice
    assert all(once[n] <= before[n] for n in before)


def test_dedupe_does_not_depend_on_partitioning(raw):
    a = cleanse.dedupe_by_key(raw["invoice_line"], ["invoice_line_id"])
    b = cleanse.dedupe_by_key(raw["invoice_line"].repartition(7, "track_id"), ["invoice_line_id"])
    assert sorted(a.collect()) == sorted(b.collect())


def test_repair_removes_redundancy_and_old_references(raw):
    deduped = cleanse.dedupe_tables(raw)
    repaired, id_map = cleanse.repair_tables(deduped)
    red = {r.table_name: r.redundant_groups for r in
           quality.audit_redundant_rows({n: repaired[n] for n in model.MERGE_TABLES}).collect()}
    assert set(red.values()) == {0}
    old = {(r.table_name, r.old_id) for r in id_map.collect()}
    keep = {(r.table_name, r.keep_id) for r in id_map.collect()}
    assert not old & keep
    for child, column, parent in cleanse.REPOINTED:
        ids = {r[0] for r in repaired[child].select(column).distinct().collect()}
        assert not {o for t, o in old if t == parent} & ids
    assert quality.audit_future_dates({"invoice": repaired["invoice"]}).collect()[0].future_count == 0


def test_nightly_build_keys_resolve(spark, odd):
    report = {r.table_name: r.row_count for r in jobs.nightly_warehouse_build(spark, odd).collect()}
    assert set(report) == {"dim_artist", "dim_album", "dim_track", "dim_genre", "dim_media_type", "dim_date",
                           "dim_employee", "dim_customer", "fact_sales"}
    assert report["fact_sales"] > 0
