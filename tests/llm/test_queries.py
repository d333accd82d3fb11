"""The training-data jobs over folders of tables: what they choose, learn from and return."""

import os
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starforge.llm import language, queries
from starforge.session import new_work_dir


@pytest.fixture(scope="module")
def small() -> str:
    return os.environ["TEST_DATA_DIR"] + "/sf0.001"


@pytest.fixture(scope="module")
def changed(spark, small) -> str:
    """The small tables without any document."""
    folder = new_work_dir(spark, "t-empty")
    for name in ("documents", "labels"):
        spark.read.parquet(f"{small}/{name}.parquet").where("false").write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_languages_are_learned_from_the_other_documents_only(spark, small, monkeypatch):
    learned = []
    fit = language.fit_languages
    monkeypatch.setattr(language, "fit_languages", lambda docs: learned.append({r[0] for r in docs.select("doc_id").collect()}) or fit(docs))
    found = queries.identify_languages(spark, small).collect()
    held = {r.doc_id for r in found if r.held_out}
    assert held == {r.doc_id for r in found if zlib.crc32(str(r.doc_id).encode()) % 4 == 2} and not held & learned[0]
    assert len(found) == 200 == len(held | learned[0]) and all(0 <= r.score <= 1 for r in found)


def test_every_hundredth_vector_is_a_query(spark, small):
    found = queries.nearest_vectors(spark, small)
    assert {r[0] for r in found.select("query_id").distinct().collect()} == {0, 100, 200, 300, 400}
    assert found.count() == 50 and found.where("query_id = vec_id").count() == 0


def test_near_duplicates_and_grades_cover_every_document(spark, small):
    assert queries.near_duplicate_classes(spark, small).count() == queries.grade_documents(spark, small).count() == 200


def test_the_pipeline_drops_repeats_and_keeps_places_apart(spark, small):
    found = corpus_pipeline.run(spark, small)
    assert found.columns == ["place", "doc_id", "ids"] and 0 < found.count() == found.select("place").distinct().count()
    kept = found.select("doc_id").distinct()
    texts = spark.read.parquet(f"{small}/documents.parquet").join(kept, "doc_id").select(F.lower("text"))
    assert texts.count() == texts.distinct().count()
    assert found.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2


def test_an_empty_corpus_gives_no_tokens(spark, changed):
    assert corpus_pipeline.run(spark, changed).count() == 0
    assert queries.exact_copies(spark, changed).count() == queries.identify_languages(spark, changed).count() == 0
