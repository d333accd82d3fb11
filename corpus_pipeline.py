"""From raw documents to training tokens: filter, deduplicate, mix and encode a corpus.

Every stage reads what the one before it wrote and returns documents with unchanged columns; the last
returns token ids with each document's place in training.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import language, mixing, neardup, pieces, quality, queries
from starforge.llm.frames import saved


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier takes for good; junk, abuse and blank texts go."""
    model = quality.fit_quality(docs, queries.grades(queries.table(spark, sf_dir, "labels")))
    return docs.where(quality.quality(spark, model, queries.GOOD)("text")["keep"])


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a clearly recognised language."""
    return docs.where(language.language(spark, language.fit_languages(docs))("text")["clear"])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every class of near duplicates."""
    return neardup.keep_first(docs, neardup.near_duplicates(docs))


def order_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, as often as the mix of sources takes them."""
    return mixing.in_training_order(docs, queries.source_weight())


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``place, doc_id`` and the piece ``ids`` of every document; sorting by ``place`` gives the order in which ``docs`` was written.

    Spark reads files in an order of its own, so the place is taken from the names of the written files,
    which count the writing tasks and each task's files, and from the row's number in its file.
    """
    vocabulary = pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    name = F.col("_metadata.file_name")
    place = F.struct(F.regexp_extract(name, r"^part-(\d+)", 1).cast("int").alias("task"),
                     F.regexp_extract(name, r"-c(\d+)\.", 1).cast("int").alias("file"),
                     F.col("_metadata.row_index").alias("row"))
    return docs.select(place.alias("place"), "doc_id", pieces.encoder(spark, vocabulary)("text").alias("ids"))


STAGES = [
    ("quality", keep_good),
    ("language", keep_clear_language),
    ("near duplicates", keep_one_of_each),
    ("mixing", order_for_training),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
