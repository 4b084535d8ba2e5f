"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, root)``, where ``docs`` is what the stage before
kept and ``root`` holds the other tables.  All but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgestream.llm import leaks, line_dedup, packing, quality_model, queries, simhash
from edgestream.llm.storage import stored, table


def recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` of the present texts."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality_model.keep_good(docs, queries.quality_classifier(docs, table(spark, root, "labels")))


def fresh_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages that an earlier document has."""
    return recounted(line_dedup.remove_repeats(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with all benchmark passages cut out."""
    return recounted(leaks.remove_leaks(docs, table(spark, root, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of each document's tokens in training sequences."""
    return packing.pack(packing.token_pieces(docs, queries.vocabulary()))


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", fresh_lines),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written before the next stage reads it."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
