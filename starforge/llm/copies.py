"""Exact duplicates: counting quotient filters find repeated fingerprints, and bytes decide.

Every task counts the 64-bit fingerprints of its documents in a counting quotient filter. Filters keep
fingerprints whole and in order, so those of all tasks merge without loss. Spark deals them out in
slices by leading bits, and each slice is merged in a task of its own. Only documents whose fingerprint
counts more than one are looked at again, and there whole texts are compared, so equal fingerprints of
different texts do no harm.

A text with very many copies is one entry of a task's filter, and one row per task when texts are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.frames import saved

#: Documents whose fingerprints one task merges, and repeated rows counted out at once.
SLICE, CHUNK = 1 << 20, 1_000_000


def pack(prints: np.ndarray, counts: np.ndarray, known: int) -> bytes:
    """A counting quotient filter of distinct ascending fingerprints, whose first ``known`` bits are the same.

    The next bits are the quotient. It is not stored: one bit per fingerprint and per quotient tells how
    many fingerprints each quotient has. The remaining bits follow in order, then the counts above one.
    """
    n = len(prints)
    cut = min(3, max(0, n.bit_length() - 1) // 8)
    moved = prints << np.uint64(known)
    quotient = (moved >> np.uint64(64 - 8 * cut)).astype(np.int64) if cut else np.zeros(n, np.int64)
    taken = np.zeros(n + 256**cut, bool)
    taken[quotient + np.arange(n)] = True
    rest = moved.astype(">u8").view(np.uint8).reshape(n, 8)[:, cut:]
    many = counts > 1
    return b"".join([np.array([n, cut], "<i8").tobytes(), np.packbits(taken).tobytes(), rest.tobytes(),
                     np.packbits(many).tobytes(), counts[many].astype("<i8").tobytes()])


def unpack(packed: bytes, leading: int, known: int) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints and counts of a filter; ``leading`` holds the bits that its fingerprints share."""
    n, cut = np.frombuffer(packed, "<i8", 2).tolist()
    at = 16
    bits = np.frombuffer(packed, np.uint8, (n + 256**cut + 7) // 8, at)
    quotient = np.flatnonzero(np.unpackbits(bits, count=n + 256**cut)) - np.arange(n)
    at += len(bits)
    moved = np.zeros((n, 8), np.uint8)
    moved[:, cut:] = np.frombuffer(packed, np.uint8, n * (8 - cut), at).reshape(n, 8 - cut)
    at += n * (8 - cut)
    prints = moved.view(">u8").ravel().astype(np.uint64)
    if cut:
        prints |= quotient.astype(np.uint64) << np.uint64(64 - 8 * cut)
    many = np.unpackbits(np.frombuffer(packed, np.uint8, (n + 7) // 8, at), count=n).astype(bool)
    counts = np.ones(n, np.int64)
    counts[many] = np.frombuffer(packed, "<i8", int(many.sum()), at + (n + 7) // 8)
    return (prints >> np.uint64(known)) | np.uint64(leading << (64 - known)), counts


def merge(filters: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Ascending distinct fingerprints of several filters with their summed counts."""
    prints, counts = (np.concatenate(x) for x in zip(*filters))
    order = np.argsort(prints, kind="stable")  # merges the ascending runs
    prints = prints[order]
    first = np.flatnonzero(np.r_[True, prints[1:] != prints[:-1]][:len(prints)])
    return prints[first], np.add.reduceat(counts[order], first) if len(first) else counts


def repeated_fingerprints(prints: DataFrame, known: int) -> DataFrame:
    """``fingerprint, copies`` of the values that the only column of ``prints`` holds more than once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, merged = [(np.empty(0, np.uint64), np.empty(0, np.int64))], 0
        for batch in batches:
            found = np.unique(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64), return_counts=True)
            held.append(found)
            if sum(len(p) for p, _ in held) > 2 * merged + SLICE:
                held = [merge(held)]
                merged = len(held[0][0])
        values, counts = merge(held)
        slices = (values >> np.uint64(64 - known)).astype(np.int64)
        starts = np.flatnonzero(np.r_[True, slices[1:] != slices[:-1]][:len(slices)])
        ends = np.r_[starts[1:], len(slices)]
        if len(starts):
            yield pa.RecordBatch.from_arrays(
                [pa.array(slices[starts]), pa.array([pack(values[a:b], counts[a:b], known) for a, b in zip(starts, ends)], pa.binary())],
                ["slice", "filter"])

    def combine(table: pa.Table) -> pa.Table:
        leading = table.column("slice")[0].as_py()
        values, counts = merge([unpack(f.as_py(), leading, known) for f in table.column("filter")])
        many = counts > 1
        return pa.table({"fingerprint": values[many].view(np.int64), "copies": counts[many]})

    return (prints.mapInArrow(count, "slice long, filter binary").groupBy("slice")
            .applyInArrow(combine, "fingerprint long, copies long"))


def digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def exact_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Rows with the same text form a group, of which the row with the largest id stays; a null text is an
    empty one. Rows without an id stay only if none of their group has one. Of rows with the same id and
    text, one stays. Other columns are not looked at.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    slices = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")), rows.count() // SLICE)
    marked = rows.withColumn("fingerprint", F.xxhash64("text"))
    repeated = saved(repeated_fingerprints(marked.select("fingerprint"), (slices - 1).bit_length()), "repeated")
    groups = saved(
        marked.join(repeated.select("fingerprint"), "fingerprint", "left_semi").groupBy("text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
        .select(digest(F.col("text")).alias("digest"), "keep_id", "group_size"), "copies")
    # rows that agree in id and text are counted, then told apart by number
    counted = rows.groupBy("doc_id", digest(F.col("text")).alias("digest")).agg(F.count("*").alias("rows")).join(groups, "digest", "left")
    part = F.explode(F.sequence(F.lit(0), F.expr(f"(rows - 1) div {CHUNK}"))).alias("part")
    number = F.explode(F.sequence(F.lit(1), F.least(F.lit(CHUNK), F.col("rows") - F.col("part") * CHUNK))).alias("number")
    alone = F.col("group_size").isNull()
    return (counted.select("*", part).select("*", number)
            .select("doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (alone | (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("part") == 0) & (F.col("number") == 1))).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def without_copies(docs: DataFrame, found: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, with all their columns."""
    kept = found.where("kept").select(F.col("doc_id").alias("_id"), F.unhex("text_sha256").alias("_digest"))
    same = docs[doc_id].cast("long").eqNullSafe(F.col("_id")) & (digest(F.coalesce(docs[text], F.lit(""))) == F.col("_digest"))
    return docs.join(kept, same, "left_semi").dropDuplicates([doc_id, text])
