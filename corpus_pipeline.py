"""From raw documents to token files for language-model training.

Each stage takes the documents that the one before kept, is written out and read
back, and so can start again from files. ``run`` applies all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.io import checkpointed
from sheetlake.llm.benchmark_leaks import find_leaks
from sheetlake.llm.line_quality import drop_poor, learn_quality
from sheetlake.llm.mixing import mix_sources
from sheetlake.llm.near_duplicates import near_duplicates
from sheetlake.llm.shared import read, stored
from sheetlake.llm.token_files import corpus_tokens


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model, learned from ``labels``, does not reject."""
    return drop_poor(docs, learn_quality(docs, read(spark, folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Different texts under one id are told apart. Of rows that share both id and text,
    one stays. Rows without an id go if a text with an id is equal or alike.
    """
    found = near_duplicates(docs).where("not kept")
    # Read twice below, so the groups are joined back to their rows once.
    dropped = checkpointed(found.select(F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("gone_text")).distinct())
    text_hash = F.xxhash64(F.col("text").cast("string"))
    kept = docs.join(dropped, F.col("doc_id").eqNullSafe(F.col("gone_id")) & (text_hash == F.col("gone_text")), "left_anti")
    repeated = kept.groupBy(F.col("doc_id").alias("id"), text_hash.alias("hash")).count().where("count > 1").select("id", "hash")
    if repeated.isEmpty():
        return kept
    again = F.col("doc_id").eqNullSafe(F.col("id")) & (text_hash == F.col("hash"))
    once = kept.join(repeated, again, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, again, "left_anti").union(once)


def drop_leaked_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text holds no item of ``benchmark``, whatever their id; null texts stay."""
    text_hash = F.xxhash64(F.col("text").cast("string"))
    texts = docs.select(text_hash.alias("doc_id"), "text")
    leaked = find_leaks(texts, read(spark, folder, "benchmark")).select(F.col("doc_id").alias("leaked")).distinct()
    return docs.join(leaked, text_hash == F.col("leaked"), "left_anti")


def draw_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document at least once, and more often where its source is to weigh more.

    The rows are in the order of their turns, so written files keep the sources at
    their weights from first to last, with repeated draws of a document far apart.
    Documents without an id or a source are drawn like any other.
    """
    return mix_sources(docs).orderBy("turn").select("doc.*")


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The digest of each document in the token files, written in the order in which ``docs`` lies in its files.

    Null texts are empty documents; rows without an id and repeated rows stay.
    """
    return corpus_tokens(spark, folder, docs, order=("_metadata.file_name", "_metadata.row_index"))


STAGES = [
    ("quality", drop_poor_documents),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_leaked_documents),
    ("source_mix", draw_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; returns what the last one gives."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
