"""Ready-made jobs over a folder of tables: each takes ``(spark, root)`` and returns its result for every row."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgestream.llm import (language, leaks, line_dedup, packing, private_data, quality_model, quality_rules, simhash,
                            token_store, url_filter, warc)
from edgestream.llm.storage import run_dir, stored, table
from edgestream.llm.tokens import vocabulary_path


def held_out() -> Column:
    """Whether a document is kept from training, so that accuracy can be measured on it."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def quality_classifier(docs: DataFrame, labels: DataFrame) -> quality_model.Model:
    return quality_model.train(docs, labels.where(~held_out()))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality, learned from the labelled ones that are not held out."""
    docs = table(spark, root, "documents")
    scores = quality_model.score(docs, quality_classifier(docs, table(spark, root, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= quality_model.THRESHOLD).cast("int").alias("predicted"))


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether the quality rules keep it."""
    return quality_rules.judge(table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the trust of its host."""
    return url_filter.judge_urls(table(spark, root, "pages"))


def private_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data."""
    found = private_data.find_private_data(table(spark, root, "documents"))
    base = F.filter("found", lambda s: s["kind"].isin(*private_data.BASE))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in private_data.BASE]
    return found.select("doc_id", *counts, F.sha2(private_data.as_text(base), 256).alias("base_sha256"),
                        private_data.as_text(F.col("found")).alias("spans"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items."""
    return leaks.leak_report(table(spark, root, "documents"), table(spark, root, "benchmark"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the passages of several lines that an earlier one has."""
    return line_dedup.repeat_report(table(spark, root, "documents"))


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as token ids in the compact format, and checks them by reading them back."""
    path = run_dir(spark, "tokens")
    token_store.write_tokens(table(spark, root, "documents"), path, vocabulary())
    return token_store.read_tokens(spark, path)


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document's token pieces in training sequences."""
    pieces = packing.token_pieces(table(spark, root, "documents"), vocabulary())
    return packing.pack(pieces).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages as WARC archives with their index, and lists the records at the places that the index gives."""
    path = run_dir(spark, "archive")
    warc.write_archive(table(spark, root, "pages"), f"{path}/warc")
    records = stored(warc.read_archive(spark, f"{path}/warc"), "records")
    warc.write_index(records, f"{path}/index")
    return records.join(warc.read_index(spark, f"{path}/index"), ["file", "offset", "length"]).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(table(spark, root, "documents"))
    return found.select("doc_id", simhash.hexadecimal("bits").alias("fingerprint"), "component_id")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from those that are not held out."""
    docs = table(spark, root, "documents").select("doc_id", "lang", "text")
    kept_apart = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    found = language.identify(docs.drop("lang"), language.train(docs.where(~kept_apart)))
    return found.select("doc_id", kept_apart.alias("held_out"), F.col("nearest").alias("lang_pred"), "score",
                        (F.col("language") == language.UNKNOWN).alias("rejected"))


def vocabulary() -> str:
    """The public tokenizer's file, as text: it travels to the tasks with their code."""
    return Path(vocabulary_path()).read_text(encoding="utf-8")
