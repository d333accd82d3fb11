"""Quality and language: learned on small made-up texts, with odd rows among them."""

import random

import numpy as np
from pyspark.sql import functions as F

from starforge.llm import language, quality

ODD = [None, "", "   \n", "12 34 !!", "word " * 30_000]


def prose(rng: random.Random, words: str, n: int = 60) -> str:
    return " ".join(rng.choice(words.split()) for _ in range(n))


GOOD = "the river runs past old houses where people talk and read books in warm evening light"


def rated(n: int = 240) -> list[tuple[int, str, int]]:
    """Made up for the test: good prose, prose with insults, and shouted junk."""
    rng, rows = random.Random(1), []
    for i in range(n):
        text = prose(rng, GOOD)
        rows.append((i, [text.upper().replace(" ", "!! "), text.replace("old", "stupid idiot"), text][i % 3], i % 3))
    return rows


def test_grades_are_ordered_and_held_out_texts_recognised(spark):
    rows = rated()
    df = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.fit_quality(df, df.where("doc_id < 180").select("doc_id", "grade"))
    assert (np.diff(model.thresholds) > 0).all()
    judge = quality.quality(spark, model, 2)
    found = df.where("doc_id >= 180").select("grade", judge("text").alias("q")).select("grade", "q.*").collect()
    assert sum((r.grade == 2) == r.keep for r in found) >= 0.95 * len(found)
    mean = [np.mean([r.expected_grade for r in found if r.grade == g]) for g in range(3)]
    assert mean[0] < mean[1] < mean[2]


def test_scores_equal_the_features_times_the_weights():
    rows = rated(60)
    found = [quality.features(t, 14) for _, t, _ in rows]
    model = quality.fit_grades([a for a, _ in found], [b for _, b in found], np.array([g for *_, g in rows]), 14, steps=20)
    for (slots, values), (_, text, _) in zip(found, rows):
        assert abs(model.score(text) - float(values @ model.weights[slots])) < 1e-4


def test_quality_of_odd_rows_and_without_ratings(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    none = df.select("doc_id", F.lit(None).cast("int").alias("grade"))
    judge = quality.quality(spark, quality.fit_quality(df, none), 1)
    found = [tuple(r.q) for r in df.orderBy("doc_id").select(judge("text").alias("q")).collect()]
    assert found == [(0.0, 0.0, False)] * 3 + [(1.0, 1.0, True)] * 2
    assert df.where("false").select(judge("text")).count() == 0


LANGUAGES = {"en": GOOD, "de": "der fluss fließt an alten häusern vorbei wo leute abends bücher lesen und reden",
             "fr": "la rivière passe devant les vieilles maisons où les gens parlent et lisent des livres"}


def test_languages_are_told_apart(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, LANGUAGES[k], 20), k) for i, k in enumerate(list(LANGUAGES) * 60)]
    df = spark.createDataFrame(rows + [(900, None, "en"), (901, "text", None)], "doc_id long, text string, lang string")
    judge = language.language(spark, language.fit_languages(df.where("doc_id % 4 != 2")))
    held = df.where("doc_id % 4 = 2 and lang is not null").select("lang", judge("text").alias("l")).collect()
    assert sum(r.l.lang_pred == r.lang for r in held) >= 0.95 * len(held)
    assert all(0 <= r.l.score <= 1 for r in held)
    odd = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "i int, text string").orderBy("i").select(judge("text").alias("l")).collect()
    assert [r.l.lang_pred for r in odd[:4]] == ["und"] * 4 and odd[4].l.lang_pred in LANGUAGES


def test_without_known_languages_everything_is_undetermined(spark):
    df = spark.createDataFrame([("some text", None)], "text string, lang string")
    judge = language.language(spark, language.fit_languages(df))
    assert df.select(judge("text")["lang_pred"]).first()[0] == "und"


def test_every_language_learns_as_many_excerpts_from_all_parts_of_its_texts(spark):
    rng = random.Random(5)
    letters = {"ru": "абвгдежзиклмн", "zh": "天地玄黄宇宙洪荒日月盈昃", "en": "abcdefghij", "rare": "qxz"}
    rows = [(k, "".join(rng.choice(v) for _ in range(900))) for k, v in letters.items() for _ in range(3 if k == "rare" else 90)]
    rows += [("en", "copied " * 40)] * 5000  # copies made up for the test; they count once
    model = language.fit_languages(spark.createDataFrame(rows, "lang string, text string"), sample=64, dictionary_bytes=8192, most_languages=3)
    assert set(model.dictionaries) == {"en", "ru", "zh"}
    for name, content in model.dictionaries.items():
        excerpts = content.decode().split(" ")
        assert len(content) <= 8192 and len(excerpts) >= 64
        starts = [t.find(e) for e in excerpts for k, t in rows if k == name and len(e) > 30 and e in t]
        assert max(starts) > 600
