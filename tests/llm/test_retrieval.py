"""Search, neighbours, pieces, URLs and fixity against brute-force versions or exact round trips."""

import gzip
import math
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from starforge.llm import fixity, neighbours, pieces, urls
from starforge.session import new_work_dir


def test_hilbert_curve_visits_every_cell_in_single_steps():
    grid = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    key = neighbours.hilbert_key(grid, 3)
    assert sorted(key) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(key)], axis=0)).sum(1) == 1).all()


def test_neighbours_reach_the_recall_and_skip_unusable_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 100)
    rng = np.random.default_rng(6)
    points = rng.normal(size=(1500, 12)).astype(np.float32)
    points[700:760] = points[700]  # one vector many times
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(2000, None), (2100, [0.0] * 12), (2200, [None] + [1.0] * 11), (2300, [float("nan")] * 12), (2400, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.neighbours(df, F.col("vec_id") % 50 == 0).collect()
    hits, ids, exact = 0, np.arange(1500), points.astype(float)
    for q in range(0, 1500, 50):
        near, distance = neighbours.nearest(exact[q], exact[ids != q], ids[ids != q], 10)
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r for r, *_ in own] == list(range(1, 11)) and all(abs(s - math.dist(exact[q], exact[i])) < 1e-12 for _, i, s in own)
        hits += len(set(near) & {i for _, i, _ in own})
        if q == 700:
            assert [i for _, i, _ in own] == list(range(701, 711))
    assert hits >= 0.9 * 300 and max(r.query_id for r in found) < 1500
    assert neighbours.neighbours(df.where("false"), F.lit(True)).count() == 0


def test_grouped_vectors_need_few_comparisons(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 1000)
    monkeypatch.setattr(neighbours, "PLACING", 0)  # so that few queries are worth many curves
    rng = np.random.default_rng(3)
    points = rng.normal(size=(100, 24))[np.arange(20_000) % 100] + rng.normal(size=(20_000, 24)) / 8
    points[500:900] = points[500]  # one vector many times, asked for many times
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    seen = []
    measure = neighbours.search_width
    monkeypatch.setattr(neighbours, "search_width", lambda *a: seen.append(measure(*a)) or seen[-1])
    found = neighbours.neighbours(df, F.col("vec_id") % 100 == 0).collect()
    curves, width = seen[0]
    assert 2 * width * curves < 0.1
    hits, ids = 0, np.arange(20_000)
    for q in range(0, 20_000, 100):
        near, _ = neighbours.nearest(points[q], points[ids != q], ids[ids != q], 10)
        hits += len(set(near.tolist()) & {r.vec_id for r in found if r.query_id == q})
    assert len(found) == 2000 and hits >= 0.9 * 2000


ODD = ["", " ", "  two  spaces ", "▁mark ▁▁", "naïve 東京 🦊\n\ttab", "\x00", "x" * 30_000, "word " * 20_000]


def test_pieces_round_trip_and_best_score(spark, piece_model):
    vocabulary = pieces.load_vocabulary(piece_model)
    rng = random.Random(8)
    texts = ODD + ["".join(rng.choice("abcdeinrst  ,.é") for _ in range(80)) for _ in range(60)]
    df = spark.createDataFrame([(t,) for t in [*texts, None]], "text string")
    found = df.select("text", pieces.encoder(spark, vocabulary)("text").alias("ids")).withColumn("back", pieces.decoder(spark, vocabulary)("ids"))
    rows = found.collect()
    assert len(rows) == len(texts) + 1 and all(r.text == r.back for r in rows) and [r.ids for r in rows if r.text is None] == [None]
    # another implementation of the same model, given the same scores
    names = {i: (p, s) for p, (i, s) in vocabulary.pieces.items()} | {b: (f"<0x{n:02X}>", -1000.0) for n, b in enumerate(vocabulary.byte_ids)}
    other = Tokenizer(models.Unigram([names.get(i, (f"<none {i}>", -1000.0)) for i in range(max(names) + 1)], 0, True))
    score = {i: s for i, (_, s) in names.items()}
    for r in rows[len(ODD):-1]:
        marked = "▁" + r.text.replace(" ", "▁")
        assert math.isclose(sum(score[i] for i in r.ids), sum(score[i] for i in other.encode(marked).ids), rel_tol=1e-6)


RULES = [urls.Rule("block", "net", "/"), urls.Rule("allow", "example.net", "/en/"), urls.Rule("block", "example.com", "/de/")]


def test_urls_follow_the_longest_rule_then_the_list(spark, monkeypatch):
    monkeypatch.setattr(urls, "MOST_BLOCKS", 1)  # a full filter, so that the exact join has work
    listed = spark.createDataFrame([(f"http://bad{i}.org/x",) for i in range(400)] + [(None,), ("no url",)], "url string")
    given = {"http://a.EXAMPLE.net/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"), "http://example.net/fr": ("example.net", "/fr", "net/", "block"),
             "http://example.net": ("example.net", "", None, "allow"), "https://notexample.com/de/1": ("notexample.com", "/de/1", None, "allow"),
             "https://www.bad7.org/x/?utm_source=a#top": ("www.bad7.org", "/x/", None, "block"), "http://bad7.org/y": ("bad7.org", "/y", None, "allow"),
             "a?b://c/d": ("c", "/d", None, "allow"), "nothing": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow")}
    rows = [(i, u) for i, u in enumerate(given)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string").withColumn("rule", F.lit("clash"))
    found = urls.filter_urls(pages, RULES, listed)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(str((i, *given[u])) for i, u in rows)
    assert "Python" not in found._jdf.queryExecution().toString()
    assert urls.filter_urls(pages.where("false"), RULES, listed.where("false")).count() == 0


def test_fixity_finds_exactly_the_damaged_records(spark):
    rows = [(i, f"http://h/{i}", "page " * (i % 400)) for i in range(900)] + [(900, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    places = fixity.lay_out(pages, file_bytes=300_000)
    records = pages.join(places, "page_id").withColumn("record", fixity.warc_record(F.col("url"), F.col("html")))
    end = {}
    for r in sorted(records.collect(), key=lambda r: (r.file, r.offset)):
        assert r.offset == end.get(r.file, 0) and r.length == len(r.record.encode())
        end[r.file] = r.offset + r.length
    assert len(end) > 1
    # damage made up for the test
    damaged = records.where("page_id != 17").withColumn("record", F.when(F.col("page_id").isin(5, 600), F.reverse("record")).otherwise(F.col("record")))
    at = {(r.file, r.offset): r.page_id for r in records.collect()}
    whole, copy = fixity.manifest(records), fixity.manifest(damaged)
    assert {(at[r.file, r.offset], r.kind) for r in fixity.find_damage(whole, copy).collect()} == {(5, "altered"), (600, "altered"), (17, "missing")}
    assert {r.kind for r in fixity.find_damage(copy, whole).collect()} == {"altered", "extra"}
    assert fixity.find_damage(whole, whole).count() == 0 and fixity.find_damage(whole.where("false"), whole.where("false")).count() == 0


def test_damage_to_stored_bytes_is_found_where_it_is(spark):
    rows = [(i, f"http://h/{i}", "pâge\r\n\r\n" * (i % 300)) for i in range(600)] + [(7, "http://h/7", "again"), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2)
    whole, copy = new_work_dir(spark, "t-warc"), new_work_dir(spark, "t-warc-copy")
    fixity.write_archive(pages, whole, file_bytes=300_000)
    files = {r.file: bytes(r.content) for r in fixity.stored_files(spark, whole).collect()}
    records = {(f, at): r for f, content in files.items() for at, r in fixity.cut_records(content)}
    assert len(files) > 2 and len(records) == len(rows)
    want = [("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: %s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
             % (u or "", len((h or "").encode()), h or "")).encode() for _, u, h in rows]
    assert sorted(map(gzip.decompress, records.values())) == sorted(want)
    assert all(gzip.decompress(c).count(b"WARC/1.0") == len([1 for g, _ in records if g == f]) for f, c in files.items())
    # damage made up for the test: two changed bytes and a cut file
    starts = {f: sorted(at for g, at in records if g == f) for f in files}
    one, two, three = sorted(files)[:3]
    body, end = starts[one][3], starts[two][4]
    damaged = {f: bytearray(c) for f, c in files.items()}
    damaged[one][body + 40] ^= 1
    damaged[two][end + len(records[two, end]) - 6] ^= 255
    last = starts[three][-3:]
    del damaged[three][last[0] + 20:]
    fixity.store_files(spark.createDataFrame([(f, bytes(c)) for f, c in damaged.items()], "file long, content binary"), copy)
    found = fixity.find_damage(fixity.stored_manifest(spark, whole), fixity.stored_manifest(spark, copy)).collect()
    assert {(r.file, r.offset, r.kind) for r in found} == {
        (one, body, "altered"), (two, end, "altered"), (three, last[0], "altered"), (three, last[1], "missing"), (three, last[2], "missing")}
