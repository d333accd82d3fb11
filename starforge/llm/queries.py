"""The training-data operators applied to a folder of tables: one function per query."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import codes, copies, language, neardup, neighbours, pieces, quality, sharding

#: Weights that sources take in turn, in the order of their names.
SOURCE_WEIGHTS = (3, 1, 2)

#: Grades: junk, readable but abusive, good. Documents are selected for being good.
JUNK, ABUSIVE, GOOD = 0, 1, 2

SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def grades(labels: DataFrame) -> DataFrame:
    """``doc_id, grade`` from binary labels; rows whose grade they leave open are out."""
    grade = F.when(F.col("quality") == 0, JUNK).when(F.col("toxic") == 1, ABUSIVE).when(
        (F.col("quality") == 1) & (F.col("toxic") == 0), GOOD)
    return labels.select("doc_id", grade.alias("grade")).where("grade is not null")


def grade_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected grade, its probability of being good, and whether it is kept."""
    docs = table(spark, folder, "documents")
    model = quality.fit_quality(docs, grades(table(spark, folder, "labels")))
    return docs.select("doc_id", quality.quality(spark, model, GOOD)("text").alias("q")).select("doc_id", "q.*")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the rest are held out."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    docs = table(spark, folder, "documents")
    model = language.fit_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language.language(spark, model)("text").alias("l")).select(
        "doc_id", "held_out", "l.*")


def source_weight() -> Column:
    return F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), ((F.col("_place") - 1) % len(SOURCE_WEIGHTS) + 1).cast("int"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return neighbours.neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def encode_documents(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Every document as piece ids, their number, and whether they decode to the very text."""
    vocabulary = pieces.load_vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encode, decode = pieces.encoder(spark, vocabulary), pieces.decoder(spark, vocabulary)
    return (table(spark, folder, "documents").select("doc_id", "text", encode("text").alias("ids"))
            .select("doc_id", "ids", F.size("ids").alias("n_ids"), decode("ids").eqNullSafe(F.col("text")).alias("exact")))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    return neardup.near_duplicates(table(spark, folder, "documents"))


def place_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    return sharding.place(table(spark, folder, "documents"), SHARDS)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of identical texts and whether it is the one that stays."""
    return copies.exact_duplicates(table(spark, folder, "documents"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding and its error, the error of all embeddings with its label, and the codebooks' hash."""
    found, books = codes.compress(table(spark, folder, "embeddings"), carry=("label",))
    by_label = found.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return found.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))
