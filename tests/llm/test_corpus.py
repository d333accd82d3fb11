"""Mixing, near duplicates and sharding against brute-force versions on small made-up tables."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starforge.llm import graph, neardup, sharding
from starforge.llm.frames import saved


def targets_by_rounds(sizes: dict, weights: dict, total: float, repeats: int) -> dict:
    """Share by weight; fix those above their cap and share again, until none is above."""
    fixed: dict = {}
    while True:
        rest = [s for s in sizes if s not in fixed]
        left = total - sum(fixed.values())
        share = {s: left * weights[s] / sum(weights[t] for t in rest) for s in rest}
        over = [s for s in rest if share[s] > repeats * sizes[s]]
        if not over:
            return fixed | share
        fixed |= {s: repeats * sizes[s] for s in over}


def test_training_order_takes_documents_with_missing_or_repeated_ids(spark):
    rows = [(None if i % 3 == 0 else 7 if i % 3 == 1 else i, f"w{i} " * (5 + i // 2 % 4), "ab"[i % 2]) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    ordered = corpus_pipeline.order_for_training(spark, docs, "")
    assert ordered.columns == docs.columns
    # source a weighs three times as much as b and meets its limit of two copies; b is wanted once
    assert Counter(map(tuple, ordered.collect())) == {r: 2 if r[2] == "a" else 1 for r in rows}


def test_tokens_keep_the_training_order_over_several_files(spark):
    # later files are larger, and larger files are read first
    docs = spark.range(600).select(F.col("id").alias("doc_id"), F.expr("repeat(uuid(), int(id / 20))").alias("text"))
    written = saved(docs.repartitionByRange(6, "doc_id").sortWithinPartitions("doc_id"), "ordered")
    assert len(written.inputFiles()) == 6 and [r.doc_id for r in written.collect()] != list(range(600))
    found = corpus_pipeline.encode(spark, written, "")
    assert [r.doc_id for r in saved(found, "tokens").orderBy("place").collect()] == list(range(600))


def text_groups(rng: random.Random) -> list[tuple[int, str]]:
    texts = []
    for g in range(12):
        base = [f"w{rng.randint(0, 5000)}" for _ in range(150)]
        for _ in range(rng.randint(1, 8)):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(150)] = f"x{rng.randint(0, 5000)}"
            texts.append(" ".join(copy))
    texts += texts[:9] + ["two words", "Two  words", "long " * 20_000]
    return list(enumerate(texts))


@pytest.mark.parametrize("block", [1500, 4])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(neardup, "BLOCK", block)
    rows = text_groups(random.Random(5))
    sets = {i: set(neardup.shingles(t).tolist()) for i, t in rows}
    links, root = Counter(), {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                links.update((i, j))
                a, b = root[i], root[j]
                root = {k: min(a, b) if r in (a, b) else r for k, r in root.items()}
    odd = [(1000, None), (1001, " "), (1002, "")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string").withColumn("node", F.lit(1))
    found = neardup.near_duplicates(docs)
    assert {r.doc_id: (r.class_id, r.links) for r in found.collect()} == (
        {i: (root[i], links[i]) for i in sets} | {i: (i, 0) for i, _ in odd})
    kept = neardup.keep_first(docs, found)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root.values()) | {i for i, _ in odd})


def test_near_duplicates_of_nothing_and_of_rows_without_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (4, "a b c d e f")], "doc_id long, text string")
    assert neardup.near_duplicates(docs.where("false")).count() == 0
    assert sorted((r.class_id, r.links) for r in neardup.near_duplicates(docs).collect()) == [(4, 2)] * 3


def collection(spark, changes: int):
    """Pairs of documents that differ in some of their 300 words, as nodes with signatures."""
    rng = random.Random(changes)
    rows = []
    for i in range(400):
        words = [str(rng.random()) for _ in range(300)]
        copy = list(words)
        for at in rng.sample(range(300), changes):
            copy[at] = "x"
        rows += [(2 * i + j, neardup.signature(neardup.shingles(" ".join(w)), 18).tobytes()) for j, w in enumerate((words, copy))]
    return spark.createDataFrame(rows, "node long, signature binary")


def test_prefixes_shorten_until_the_pairs_of_the_collection_meet(spark):
    close, loose = (neardup.depth_for(collection(spark, n), 0.8, 0.999, 18) for n in (1, 6))
    assert close == neardup.DEPTH and 3 <= loose < close
    nothing = collection(spark, 1).where("node % 2 = 0")
    assert neardup.depth_for(nothing, 0.8, 0.999, 18) == 5


def test_a_few_looser_pairs_in_a_large_collection_shorten_the_prefixes(spark):
    others = np.random.default_rng(1).integers(0, 1 << 16, (20_000, 18 * neardup.DEPTH), np.uint16)
    nodes = spark.createDataFrame([(1000 + i, x.tobytes()) for i, x in enumerate(others)], "node long, signature binary")
    assert neardup.depth_for(nodes.unionByName(collection(spark, 6).where("node < 6")), 0.8, 0.999, 18) < neardup.DEPTH - 3


def test_common_boilerplate_does_not_bring_texts_together(spark):
    rng = random.Random(3)
    common = " ".join(f"notice{i}" for i in range(60))
    rows = [(i, common + " " + " ".join(str(rng.random()) for _ in range(90))) for i in range(1500)]
    nodes = spark.createDataFrame([(i, neardup.signature(neardup.shingles(t), 18).tobytes()) for i, t in rows], "node long, signature binary")
    largest = neardup.meeting_places(nodes, neardup.depth_for(nodes, 0.8, 0.999, 18), 18).groupBy("tree", "place").count().agg(F.max("count")).first()[0]
    assert largest < len(rows) / 5
    assert neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).where("links > 0").count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (60, 60)], "a long, b long")
    assert dict(map(tuple, graph.components(edges).collect())) == {i: 0 for i in range(1, 41)} | {51: 50}


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(10)]
    table = sharding.fill_table(names)
    assert np.ptp(np.bincount(table)) <= 1
    fewer = sharding.fill_table(names[:-1])
    assert (table != fewer).mean() < 0.2
    double = np.bincount(sharding.fill_table({"a": 2, "b": 1}))
    assert abs(double[0] - 2 * double[1]) <= 2
    rows = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "doc_id long, slot string")
    found = sharding.place(rows, names).collect()
    assert len(found) == 3 and len({r.shard for r in found if r.doc_id == 1}) == 1 and all(names[table[r.slot]] == r.shard for r in found)
    for wrong in ([], ["a", "a"], {"a": 0}):
        with pytest.raises(ValueError):
            sharding.fill_table(wrong)
