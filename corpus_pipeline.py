"""Turn raw documents into packed training sequences.

Five stages, each on all that the one before kept: drop documents in no identifiable language, exact
copies, near duplicates and documents with benchmark passages, then tokenise and pack the rest.
Between stages the documents are stored as Parquet, so that a stage can be run again by itself.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeward.llm import decontaminate, exact_dedup, language, packing, simhash
from lakeward.llm.queries import tokenizer_file
from lakeward.session import read_table, small_batches, stored


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """``stage``, with whole texts sent to Python a few megabytes at a time."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        with small_batches(spark):
            return stage(spark, docs, tables_dir)
    return run_stage


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with row_id, a number that every row has for itself, since a doc_id may be null or shared.

    It is the row's place in the stored files, so it is the same however often and in whatever parts the
    files are read. Documents that don't come from files are stored first.
    """
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")]
    try:
        placed = docs.select("*", *place)
    except AnalysisException:
        placed = stored(docs, "unnumbered").select("*", *place)
    # One row per file.
    files = placed.select("file").distinct().withColumn("nth", F.row_number().over(Window.orderBy("file")))
    return (placed.join(F.broadcast(stored(files, "files")), "file")
            .withColumn("row_id", F.expr("shiftleft(cast(nth as bigint), 40) + place")).drop("file", "nth", "place"))


def by_row(docs: DataFrame) -> DataFrame:
    """Numbered documents as the operators take them, with the row_id in place of the doc_id."""
    return docs.withColumn("doc_id", F.col("row_id")).drop("row_id")


def without(docs: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """Numbered ``docs`` but the rows whose row_id is a doc_id in ``dropped``; the numbers are left out.

    The ids are stored first: the join then knows their size, and while it is small the documents stay
    where they are.
    """
    rows = stored(dropped.select(F.col("doc_id").alias("row_id")).distinct(), name)
    return docs.join(rows, "row_id", "left_anti").drop("row_id")


def one_of_each(docs: DataFrame, groups: DataFrame, name: str) -> DataFrame:
    """Of each group keep the row with the smallest doc_id; a null doc_id counts as the largest.

    ``groups`` has the row_id of numbered ``docs`` as doc_id, and the group.
    """
    groups = stored(groups.select("doc_id", "group"), f"{name}-groups")
    first = (groups.join(docs.select(F.col("row_id").alias("doc_id"), F.col("doc_id").alias("own")), "doc_id")
             .groupBy("group").agg(F.min(F.struct(F.col("own").isNull(), "own", "doc_id")).alias("first"))
             .select("first.doc_id"))
    return without(docs, groups.join(first, "doc_id", "left_anti"), name)


@in_small_batches
def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no identifiable language: their text is null or has no letter.

    Where ``lang`` is null, it becomes the predicted language unless another one is nearly as likely.
    """
    docs = numbered(docs)
    found = stored(language.identify(by_row(docs), language.fit(by_row(docs))), "languages")
    clear = found.where((F.col("lang_pred") != language.UNKNOWN) & ~F.col("ambiguous"))
    missing = docs.where("lang is null").select(F.col("row_id").alias("doc_id"))
    filled = stored(clear.join(missing, "doc_id", "left_semi")
                    .select(F.col("doc_id").alias("row_id"), F.col("lang_pred").alias("_predicted")), "filled-languages")
    docs = docs.join(filled, "row_id", "left").withColumn("lang", F.coalesce("lang", "_predicted")).drop("_predicted")
    return without(docs, found.where(F.col("lang_pred") == language.UNKNOWN), "unknown-language")


@in_small_batches
def keep_one_of_each_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with the same text keep the one with the smallest doc_id."""
    docs = numbered(docs)
    copies = exact_dedup.find_copies(by_row(docs)).where("group_size > 1")
    return one_of_each(docs, copies.withColumn("group", F.col("keep_id")), "copies")


@in_small_batches
def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest doc_id."""
    docs = numbered(docs)
    found = simhash.near_duplicates(by_row(docs), shingle=4, distance=4)
    return one_of_each(docs, found.withColumn("group", F.col("component_id")), "near-duplicates")


@in_small_batches
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    docs = numbered(docs)
    return without(docs, decontaminate.find_passages(by_row(docs), read_table(spark, tables_dir, "benchmark")), "leaks")


@in_small_batches
def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut all documents into training sequences of 2048 tokens; the pieces carry their ids."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES: list[tuple[str, Stage]] = [
    ("language", keep_known_languages),
    ("exact_dedup", keep_one_of_each_text),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontaminate", drop_benchmark_leaks),
    ("pack", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``; returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, tables_dir)
