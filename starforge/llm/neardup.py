"""Near-duplicate documents: a Jaccard join on word shingles through a MinHash LSH forest.

A document is the set of its five-word shingles. A forest of prefix trees over MinHash signatures
brings similar sets together: documents meet in a tree if the first values of their signatures agree.
Long prefixes meet rarely by chance but also miss true pairs, so the matched prefix is shortened value
by value until enough of the similar pairs meet in some tree. How many do is measured on the collection
itself: all pairs that meet by the longest prefixes are compared by their whole signatures. Collections of very
close copies need long prefixes only, others shorter ones. Documents that meet are compared exactly, within
each meeting place by itself, and a pair that meets in several trees only counts in the first.

Equal shingle sets are one node from the start, however many documents share them. A large meeting place
is compared in blocks, so no task holds more than two blocks, and tasks return one row per document and
not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.frames import saved
from starforge.llm.graph import components
from starforge.llm.memo import Memo

#: Signature values per tree, and documents compared in one block.
DEPTH, BLOCK = 8, 1500
#: Width of a band of similarity.
BAND = 0.05

_PRIME, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_word_hash = Memo(xxhash.xxh3_64_intdigest)


def shingles(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted hashes of the distinct word sequences of a text, ignoring case and white space.

    A text of fewer words than a shingle is one shingle; a null or blank one has none.
    """
    found = (text or "").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(_word_hash.__getitem__, found), np.uint64, len(found))
    k = min(words, len(h))
    rolled = np.zeros(len(h) - k + 1, np.uint64)
    for i in range(k):
        rolled = rolled * _PRIME + h[i:len(h) - k + 1 + i]
    rolled = (rolled ^ (rolled >> np.uint64(32))) * _MIX
    return np.unique(rolled ^ (rolled >> np.uint64(32)))


@lru_cache
def _factors(n: int) -> np.ndarray:
    return np.random.default_rng(7).integers(1, 1 << 62, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(found: np.ndarray, trees: int) -> np.ndarray:
    """The MinHash values of a shingle set, 16 bits each, ``DEPTH`` for every tree."""
    factors = _factors(trees * DEPTH)
    least = np.full(trees * DEPTH, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(found), 2048):
        least = np.minimum(least, (found[i:i + 2048, None] * factors).min(0))
    return ((least ^ (least >> np.uint64(29))) * _MIX >> np.uint64(48)).astype(np.uint16)


def depth_for(nodes: DataFrame, similarity: float, recall: float, trees: int) -> int:
    """The longest prefix with which similar pairs of this collection meet in at least ``recall`` of the cases.

    The pairs are all those of the collection that meet by whole prefixes. How alike two documents are, by the share of
    equal signature values, tells how often such pairs meet, and so for how many pairs each one found stands. Every
    band of similarity that occurs has to reach the recall, so that many close copies do not hide a few looser ones.
    Since the share is an estimate, a band below the similarity counts too. Every task returns a few counts. Without any
    such pair, pairs of just the similarity count.
    """
    values, least = trees * DEPTH, similarity - BAND

    def meet(batch: pd.DataFrame) -> pd.DataFrame:
        pairs = np.zeros(values + 1, np.int64)
        for _, group, new in _groups(batch):
            known = np.frombuffer(b"".join(group["signature"]), np.uint16).reshape(-1, values)
            step = 1 + (1 << 17) // len(known)
            for start in range(0, len(known), step):
                equal = np.count_nonzero(known[start:start + step, None] == known, axis=2)
                pairs += np.bincount(equal[new[start:start + step]], minlength=values + 1)
        equal = np.flatnonzero(pairs)
        equal = equal[equal >= least * values]
        return pd.DataFrame({"equal": equal, "pairs": pairs[equal]})

    def chance(alike: float, depth: int) -> float:
        return 1 - (1 - alike**depth) ** trees

    met = _in_tasks(meeting_places(nodes, DEPTH, trees), nodes).join(nodes.select("node", "signature"), "node")
    seen = met.groupBy("task").applyInPandas(meet, "equal long, pairs long").groupBy("equal").agg(F.sum("pairs").alias("pairs")).collect()
    bands: dict[int, list[tuple[float, float]]] = {}
    for r in seen:
        alike = r.equal / values
        bands.setdefault(int((alike - least) / BAND), []).append((alike, r.pairs / chance(alike, DEPTH)))

    def share(band: list[tuple[float, float]], depth: int) -> float:
        return sum(n * chance(alike, depth) for alike, n in band) / sum(n for _, n in band)

    depths = range(DEPTH, 0, -1)
    return next((d for d in depths if all(share(b, d) >= recall for b in bands.values() or [[(similarity, 1)]])), 1)


def first_meetings(places: np.ndarray, tree: int, first: np.ndarray) -> np.ndarray:
    """Which pairs of documents meet in no tree before ``tree``; ``places`` has a row per document, a column per tree.

    ``first`` marks the documents of one block. If there are others too, only pairs between the blocks count.
    """
    new = np.ones((len(places), len(places)), bool)
    for column in places[:, :tree].T:
        new &= column[:, None] != column
    np.fill_diagonal(new, False)
    return new if first.all() else new & (first[:, None] != first)


def compare(sets: list[np.ndarray], weights: np.ndarray, new: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """For each set the summed weights of similar others, and the place of the first set it is linked to, over any chain.

    Only pairs that ``new`` marks count.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1  # a shingle of one set is in no intersection
    owner, column = owner[shared], column[shared]
    column = np.unique(column, return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), np.float32)
    width = max(256, (1 << 22) // n)
    for start in range(0, int(column.max(initial=-1)) + 1, width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((n, width), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        common += part @ part.T
    linked = new & (common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-6)
    label = np.arange(n)
    while True:
        lower = np.minimum(label, np.where(linked, label[None, :], n).min(1))
        lower = lower[lower]
        if (lower == label).all():
            return linked @ weights, label
        label = lower


def near_duplicates(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", similarity: float = 0.8, words: int = 5,
    recall: float = 0.999, trees: int = 18,
) -> DataFrame:
    """``doc_id, class_id, links`` for every row of ``docs``.

    ``links`` is the number of other rows whose shingle sets have at least the given Jaccard similarity,
    copies included. ``class_id`` is the smallest id among the rows that links connect, over any chain.
    Null and blank texts are alone in their class. Rows with equal ids are documents of their own.
    Two different sets share a 64-bit node with a chance of about n * n / 2**65 among n texts.
    """

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t, words) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "text_key": batch["text_key"],
                "node": [xxhash.xxh3_64_intdigest(s.tobytes()) >> 1 if len(s) else None for s in sets],
                "signature": [signature(s, trees).tobytes() if len(s) else None for s in sets]}).astype({"node": "Int64"})

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_key"))
    sketched = saved(rows.mapInPandas(sketch, "doc_id long, text_key long, node long, signature binary"), "sketches")
    one = F.min(F.struct("doc_id", "text_key"))
    nodes = saved(sketched.where("node is not null").groupBy("node")
                  .agg(F.count("*").alias("copies"), F.min("doc_id").alias("lowest"), one.alias("one"), F.any_value("signature").alias("signature")), "nodes")

    met = meeting_places(nodes, depth_for(nodes, similarity, recall, trees), trees)
    links = saved(_compare_met(rows, nodes, met, similarity, words), "links")
    chained = components(links.select("node", "leader"))
    classes = (nodes.join(links.groupBy("node").agg(F.sum("others").alias("others")), "node", "left")
               .join(chained, "node", "left")
               .select("node", F.coalesce("component", "node").alias("class"), "lowest",
                       (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links")))
    lowest = classes.groupBy("class").agg(F.min("lowest").alias("class_id"))
    found = classes.join(lowest, "class").select("node", "class_id", "links")
    return sketched.select("doc_id", "node").join(found, "node", "left").select(
        "doc_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("links"))


def meeting_places(nodes: DataFrame, depth: int, trees: int) -> DataFrame:
    """``node, places, tree, place, low, high, own``: where documents meet others for the first time.

    ``places`` are a document's places in all trees, ``place`` the one where it meets. A place of many
    documents is cut into blocks that meet pair by pair, as ``low`` and ``high``; ``own`` is the document's block.
    """
    value = np.dtype(np.uint16).itemsize
    place = F.transform(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: F.xxhash64(
        t, F.substring("signature", t * (DEPTH * value) + 1, F.lit(depth * value))))
    placed = nodes.select("node", place.alias("places"))
    shared = (placed.select("node", F.posexplode("places").alias("tree", "place")).groupBy("tree", "place")
              .agg(F.count("*").alias("n"), F.bit_xor("node").alias("members")).where("n > 1"))
    # the same documents often meet again in later trees, where nothing is new
    first = shared.groupBy("n", "members").agg(F.min(F.struct("tree", "place")).alias("at")).select("at.*", F.ceil(F.col("n") / F.lit(BLOCK)).cast("int").alias("blocks"))
    block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    # most documents meet nobody, so all places of a document join only those that do
    return (placed.select("node", F.posexplode("places").alias("tree", "place")).join(first, ["tree", "place"]).join(placed, "node")
            .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")).select("*", block)
            .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("other", "blocks"))


_PLACE = ["tree", "place", "low", "high"]


def _in_tasks(met: DataFrame, nodes: DataFrame) -> DataFrame:
    """Meeting places with their ``task``: small ones share tasks, and a pair of large blocks has a task of its own."""
    alone = F.xxhash64(*_PLACE)
    return met.withColumn("task", F.when(F.col("high") > 0, alone).otherwise(F.pmod(alone, F.lit(nodes.count() // BLOCK + 1))))


def _groups(batch: pd.DataFrame) -> Iterator[tuple[int, pd.DataFrame, np.ndarray]]:
    """Tree, documents and new pairs of every meeting place in a batch."""
    for (tree, *_), group in batch.sort_values("node").groupby(_PLACE):
        if len(group) > 1:
            places = np.stack(group["places"].to_numpy())
            yield tree, group, first_meetings(places, tree, (group["own"] == group["low"]).to_numpy() | (group["low"] == group["high"]).to_numpy())


def _compare_met(rows: DataFrame, nodes: DataFrame, met: DataFrame, similarity: float, words: int) -> DataFrame:
    """``node, others, leader``: similar rows found, and the first node that a node is linked to, per meeting place."""

    def with_news(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([batch.iloc[:0], *(group[new.any(1)] for _, group, new in _groups(batch))])

    def within(batch: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"node": [], "others": [], "leader": []}, dtype=np.int64)]
        for _, group, new in _groups(batch):
            others, label = compare([np.frombuffer(x, np.uint64) for x in group["shingles"]], group["copies"].to_numpy(), new, similarity)
            node = group["node"].to_numpy()
            found.append(pd.DataFrame({"node": node, "others": others, "leader": node[label]}))
        return pd.concat(found)

    columns = "node long, places array<long>, tree int, place long, own int, low int, high int"
    new = saved(_in_tasks(met, nodes).groupBy("task").applyInPandas(with_news, columns + ", task long"), "met")
    sets = F.pandas_udf(lambda texts: texts.map(lambda t: shingles(t, words).tobytes()), "binary")
    wanted = new.select("node").distinct().join(nodes.select("node", "copies", "one.*"), "node").alias("m")
    texts = saved(rows.alias("r").join(wanted, F.expr("r.text_key = m.text_key and r.doc_id <=> m.doc_id")).dropDuplicates(["node"])
                  .select("node", "copies", sets("text").alias("shingles")), "shingles")
    return new.join(texts, "node").groupBy("task").applyInPandas(within, "node long, others long, leader long")


def keep_first(docs: DataFrame, classes: DataFrame, *, doc_id: str = "doc_id") -> DataFrame:
    """The documents whose id names their class, with the columns of ``docs``; repeated rows once.

    A document without an id is kept unless it is near a document with one.
    """
    named = classes.where("doc_id <=> class_id").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(named, docs[doc_id].eqNullSafe(F.col("_id")), "left_semi").dropDuplicates()
