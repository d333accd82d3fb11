"""Fixity audits of WARC archives that are kept in several copies, with Merkle trees.

Every record of an archive is hashed, and the hashes of all records that start in one range of a file
are hashed again, in order of offset. Ranges join to longer ones, up to whole files. Two copies are compared
from the top: only where a range differs are its parts compared, so an audit of sound copies reads a few
hashes per file, and one of damaged copies finds the damaged records.

Archives are written by Spark tasks as .warc.gz files, every record compressed by itself, and audited from the
stored bytes: every file is read where it lies and cut into its records, so damage to any byte shows.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.frames import saved

#: Bytes covered by a node of each level, from the lowest. The last covers any file.
RANGES = (1 << 18, 1 << 24, 1 << 62)

_NODE = ["file", "node"]

#: How a compressed record starts and ends. The last byte of a gzip member is 0 if it holds less than 16 MB.
START, END = gzip.compress(b"", 3, mtime=0)[:10], b"\x00"


def warc_record(url: Column, body: Column) -> Column:
    """A WARC/1.0 resource record; null values are written as empty ones."""
    body = F.coalesce(body, F.lit(""))
    return F.concat(F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
                    F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))


def lay_out(pages: DataFrame, *, page_id: str = "page_id", url: str = "url", body: str = "html",
            file_bytes: int = 1 << 26) -> DataFrame:
    """Where each page's record lies in an archive of files of about ``file_bytes``: ``page_id, file, offset, length``.

    Pages are dealt to files by their id and follow each other by id in a file. Only lengths are
    shuffled. Rows with equal ids lie side by side.
    """
    sized = pages.select(F.col(page_id).alias("page_id"), F.octet_length(warc_record(F.col(url), F.col(body))).cast("long").alias("length"))
    total = sized.agg(F.sum("length")).first()[0] or 0
    files = total // file_bytes + 1
    order = Window.partitionBy("file").orderBy("page_id", "length").rowsBetween(Window.unboundedPreceding, 0)
    return (sized.withColumn("file", F.pmod(F.xxhash64("page_id"), F.lit(files)))
            .withColumn("offset", F.sum("length").over(order) - F.col("length")).select("page_id", "file", "offset", "length"))


def write_archive(pages: DataFrame, folder: str, *, url: str = "url", body: str = "html", file_bytes: int = 1 << 25) -> None:
    """Write every page as a record of WARC files in a new folder, one sub-folder ``file=N`` each.

    Repeated pages are records of their own. Every task writes the pages it reads, so no page is shuffled; its
    files hold equal numbers of records, as many as make ``file_bytes`` on average before compression.
    """

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                yield pa.RecordBatch.from_arrays([part["file"], pa.array(map(packed, part["record"].to_pylist()), pa.binary())], ["file", "content"])

    record = warc_record(F.col(url), F.col(body))
    length = pages.agg(F.avg(F.octet_length(record))).first()[0] or 1
    within = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    number = F.spark_partition_id().cast("long") * (1 << 20) + F.floor(within / F.lit(max(1, int(file_bytes / length))))
    store_files(pages.select(number.alias("file"), record.cast("binary").alias("record")).mapInArrow(compress, "file long, content binary"), folder)


def packed(record: bytes) -> bytes:
    """A record as a gzip member; one of 16 MB or more is followed by an empty member, so that it ends alike."""
    found = gzip.compress(record, 3, mtime=0)
    return found if found.endswith(END) else found + gzip.compress(b"", 3, mtime=0)


def store_files(parts: DataFrame, folder: str) -> None:
    """Write ``file, content``: the contents of a file's rows follow each other. Each ends in a zero byte, or gets one.

    Spark's text files end every row with a separator, which here is the row's own last byte.
    """
    ended = F.substring("content", -1, 1) == F.lit(END)
    text = F.when(ended, F.expr("substring(content, 1, octet_length(content) - 1)")).otherwise(F.col("content"))
    parts.select("file", text.cast("string").alias("value")).write.partitionBy("file").text(folder, lineSep=END.decode())


def stored_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file, content`` of the files in a folder. A task holds one file, or a few small ones."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
            .select(F.regexp_extract("path", r"/file=(\d+)/", 1).cast("long").alias("file"), "content"))


def cut_records(content: bytes) -> Iterator[tuple[int, bytes]]:
    """Offset and stored bytes of every record of a file; each lasts until the next one starts."""
    at = 0
    while at < len(content):
        following = content.find(START, at + 1)
        end = following if following >= 0 else len(content)
        yield at, content[at:end]
        at = end


def stored_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """``file, offset, length, digest`` of every record stored in a folder."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, content in zip(batch["file"], batch["content"]):
                found = [(file, at, len(r), hashlib.sha256(r).hexdigest()) for at, r in cut_records(content)]
                yield pd.DataFrame(found, columns=["file", "offset", "length", "digest"])

    return stored_files(spark, folder).mapInPandas(read, "file long, offset long, length long, digest string")


def manifest(records: DataFrame, *, record: str = "record") -> DataFrame:
    """``file, offset, length, digest`` of every record of one copy, from ``file``, ``offset`` and the record's content.

    A null record counts as an empty one. Records are hashed where they are read, so only digests travel.
    """
    content = F.coalesce(F.col(record).cast("binary"), F.lit(b""))
    return records.select("file", "offset", F.octet_length(content).alias("length"), F.sha2(content, 256).alias("digest"))


def merkle_level(parts: DataFrame, place: Column, span: int) -> DataFrame:
    """Nodes over ordered parts: the hash of all part hashes in each range of ``span`` bytes."""
    ordered = F.array_sort(F.collect_list(F.struct(place.alias("at"), F.col("digest").alias("digest"))))
    joined = F.concat_ws(" ", F.transform(ordered, lambda x: F.concat_ws(":", x["at"].cast("string"), x["digest"])))
    return (parts.groupBy("file", F.floor(place / F.lit(span)).cast("long").alias("node"))
            .agg(F.sha2(joined, 256).alias("digest")))


def merkle_tree(copy: DataFrame) -> list[DataFrame]:
    """The levels ``file, node, digest`` over a manifest, from the lowest to whole files."""
    levels = [saved(merkle_level(copy, F.col("offset"), RANGES[0]), "merkle")]
    for below, span in zip(RANGES, RANGES[1:]):
        levels.append(merkle_level(levels[-1], F.col("node"), span // below))
    return levels


def find_damage(left: DataFrame, right: DataFrame) -> DataFrame:
    """Records in which two copies differ: ``file, offset, left_digest, right_digest, kind``.

    ``left`` and ``right`` are manifests. ``kind`` is ``altered``, ``missing`` (not in the right copy) or
    ``extra`` (only there). Repeated rows at one offset are compared as a set. Equal copies, empty ones
    too, give no rows.
    """
    left, right = saved(left, "manifest"), saved(right, "manifest")
    trees = list(zip(merkle_tree(left), merkle_tree(right)))[::-1]
    suspect = None
    for (a, b), span in zip(trees, RANGES[::-1]):
        if suspect is not None:
            a, b = (_under(x, "node", suspect, above // span) for x in (a, b))
        suspect = saved(a.withColumnRenamed("digest", "a").join(b.withColumnRenamed("digest", "b"), _NODE, "full")
                        .where("not a <=> b").select(*_NODE), "suspect")
        above = span
    one, other = (_under(x, "offset", suspect, RANGES[0]).groupBy("file", "offset")
                  .agg(F.concat_ws(" ", F.array_sort(F.collect_set("digest"))).alias("digest")) for x in (left, right))
    kind = F.when(F.col("right_digest").isNull(), "missing").when(F.col("left_digest").isNull(), "extra").otherwise("altered")
    return (one.withColumnRenamed("digest", "left_digest")
            .join(other.withColumnRenamed("digest", "right_digest"), ["file", "offset"], "full")
            .where("not left_digest <=> right_digest").withColumn("kind", kind))


def _under(parts: DataFrame, place: str, suspect: DataFrame, span: int) -> DataFrame:
    """The parts that lie in a suspect range."""
    ranges = suspect.select(F.col("file").alias("_file"), F.col("node").alias("_node"))
    return parts.join(ranges, (F.col("file") == F.col("_file")) & (F.floor(F.col(place) / F.lit(span)).cast("long") == F.col("_node")), "left_semi")
