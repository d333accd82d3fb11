"""Exact duplicates, prefix tries and vector codes against brute-force versions on small made-up tables."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm import codes, copies, prefixes, queries


def test_quotient_filters_keep_every_fingerprint_and_merge_without_loss():
    rng = np.random.default_rng(1)
    for size in (0, 1, 300, 70_000):
        values = np.unique(rng.integers(0, 1 << 61, size, dtype=np.uint64)) | np.uint64(5 << 61)
        counts = rng.integers(1, 4, len(values))
        found = copies.unpack(copies.pack(values, counts, 3), 5, 3)
        assert (found[0] == values).all() and (found[1] == counts).all()
    one, two = (np.array([3, 9], np.uint64), np.array([1, 5])), (np.array([1, 9], np.uint64), np.array([2, 2]))
    assert [x.tolist() for x in copies.merge([one, two])] == [[1, 3, 9], [2, 1, 7]]


def test_exact_duplicates_equal_grouping_by_text(spark, monkeypatch):
    monkeypatch.setattr(copies, "CHUNK", 3)
    rng = random.Random(2)
    rows = [(i, rng.choice(["same", "Same", "same ", "", None, f"own {i}", "é" * 30_000])) for i in range(400)]
    rows += [(7, "twice"), (7, "twice"), (None, "twice"), (None, "no id"), (None, "no id"), (None, "alone")] + [(500, "again")] * 8
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).withColumn("digest", F.lit(1)).withColumn("rows", F.lit("x"))
    found = copies.exact_duplicates(docs)
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    want = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        sha = hashlib.sha256(text.encode()).hexdigest()
        first = True
        for i in sorted(ids, key=str):
            want[i, keep, len(ids), i == keep and first, sha] += 1
            first = first and i != keep
    assert Counter(map(tuple, found.collect())) == want
    kept = copies.without_copies(docs, found)
    assert kept.columns == docs.columns and Counter(r.text or "" for r in kept.collect()) == Counter(list(groups))
    assert copies.exact_duplicates(docs.where("false")).count() == 0


def trie(talks: dict) -> set:
    """Every beginning of the conversations with its counts."""
    nodes, below = defaultdict(list), defaultdict(set)
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            nodes[tuple(turns[:d])].append(c)
            if d:
                below[tuple(turns[:d - 1])].add(tuple(turns[:d]))
    leaves, saves, found = {}, {}, set()
    for path in sorted(nodes, key=len, reverse=True):
        members = nodes[path]
        leaves[path] = sum(leaves[x] for x in below[path]) or 1
        saves[path] = sum(saves[x] for x in below[path]) + (len(members) - 1) * (len(path[-1][1]) if path else 0)
        ends = ",".join(str(c) for c in sorted(members) if len(talks[c]) == len(path))
        found.add((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members), len(below[path]), leaves[path],
                   saves[path], hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("shard", [20_000, 9])
def test_prefix_trie_equals_counting_all_beginnings(spark, monkeypatch, shard):
    monkeypatch.setattr(prefixes, "SHARD", shard)
    rng = random.Random(4)
    said = [("user", "hi"), ("user", "hello"), ("bot", "hi"), ("", ""), ("user", "é" * 9)]
    talks = {c: [rng.choice(said) for _ in range(rng.choice([1, 2, 3, 5]))] for c in range(60)}
    talks |= {c: said[:3] for c in range(100, 160)} | {200: [("user", "long")] * 300, 201: [], 202: []}
    rows = [(c, t, role or None, text or None) for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4).withColumn("path", F.lit(1))
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    found = prefixes.prefix_trie(turns, ids).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == trie(talks)
    assert prefixes.prefix_trie(turns.where("false")).count() == 0


def nearest_entries(cut: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    square = ((cut[:, :, None] - books[None]) ** 2).sum(3)
    return square.argmin(2), square.min(2)


def test_codes_equal_measuring_every_entry_in_every_round(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 20))
    vectors = np.float32(centres[rng.integers(0, 12, 700)] + rng.normal(size=(700, 20)) / 20)
    vectors[5] = vectors[9]
    odd = [(None, [0.5] * 20, "a"), (900, None, "a"), (901, [float("nan")] * 20, "b"), (902, [None] * 20, "b"), (903, [1.0], None), (904, [], None)]
    rows = [(i, v.tolist(), "ab"[i % 2]) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string").repartition(3).withColumn("code", F.lit(0))
    found, books = codes.compress(table, carry=("label",), parts=8, entries=10, rounds=4)
    whole = np.floor(np.vstack([vectors, np.full((1, 20), 0.5)]).astype(np.float64) * 256).astype(np.int64)
    cut = np.pad(whole, ((0, 0), (0, 4))).reshape(-1, 8, 3)
    entries = cut[:10].transpose(1, 0, 2).copy()
    for _ in range(4):
        code, _ = nearest_entries(cut, entries)
        for part, entry in np.ndindex(8, 10):
            if (code[:, part] == entry).any():
                entries[part, entry] = cut[code[:, part] == entry, part].sum(0) // (code[:, part] == entry).sum()
    code, error = nearest_entries(cut, entries)
    assert (books.entries == entries).all()
    got = {r.vec_id: (list(r.code), r.error, r.label) for r in found.collect()}
    assert got == {i: (c.tolist(), e.sum(), "ab"[i % 2] if i is not None else "a") for i, c, e in zip([*range(700), None], code, error)}
    assert codes.compress(table.where("false"))[0].count() == 0


def test_few_parts_are_searched_again_once_entries_settle():
    rng = np.random.default_rng(8)
    centres = rng.integers(-2000, 2000, (16, 4, 5))
    cut = (centres[rng.integers(0, 16, 3000)] + rng.integers(-30, 30, (3000, 4, 5))).astype(float)
    history = [centres.transpose(1, 0, 2) + 9]
    state = [np.zeros((3000, 4), kind) for kind in (np.uint8, np.float32, np.uint8)]
    assert codes.assign(cut, history, *state)[1] == 12_000
    # away and back again: the steps add up, the way from there to here does not
    for step in (3000, 1):
        history.append(history[0] + step)
    errors, searched = codes.assign(cut, history, *state)
    code, error = nearest_entries(cut, history[-1])
    assert searched == 0 and (state[0] == code).all() and (errors == error).all()


def test_registered_jobs_return_a_row_per_document_and_usable_vector(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    found = queries.exact_copies(spark, odd)
    assert found.count() == docs.count() and found.where("kept").count() == docs.select(F.coalesce("text", F.lit(""))).distinct().count()
    coded = queries.vector_codes(spark, odd)
    assert coded.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert coded.where("length(code) != 32").count() == 0 and coded.select("codebooks_sha256").distinct().count() == 1
