"""Apply each operator to the whole tables of a folder, as reports that are easy to compare.

Every function takes the session and the folder of the tables. Texts, ids and spans are reduced to
checksums and counts; call the operators themselves for the full output. Tokenizer files are read
from the folder in the environment variable TOKENIZER_DIR, on the driver and on every worker.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm import (collocations, decontaminate, exact_dedup, language, licenses, packing, secrets, simhash,
                          token_store, toxicity, url_rules)
from lakeward.llm.sampling import held_out
from lakeward.session import read_table, run_dir


TOXIC_FROM = 0.3
#: Hosts and paths that are judged by hand.
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
             ("com/fr/", "allow"), ("com/de/", "block")]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, with a lexicon learned from three quarters of those with a label."""
    docs = read_table(spark, tables_dir, "documents")
    lexicon = toxicity.fit(docs.where(~held_out()), read_table(spark, tables_dir, "labels"))
    return toxicity.score(docs, lexicon).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "matches")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices of every document: how many base phrases, where, and all labels found."""
    labels = lambda column: F.array_join(F.array_sort(F.array_distinct(column)), ",")
    own, found = F.col("base.label"), F.col("detections.label")
    return licenses.scan(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first").cast("long").alias("first_word"), F.array_max("base.first").cast("long").alias("last_word"),
        labels(own).alias("base_labels"), labels(F.concat(own, found)).alias("labels"),
        F.coalesce(F.array_max("detections.score"), F.when(F.size("base") > 0, 0.5), F.lit(0.0)).alias("score"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by hand-made rules and by what is mined from their verdicts."""
    return url_rules.judge(read_table(spark, tables_dir, "pages"), URL_RULES)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those whose language is known."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.fit(docs.where(~held_out()))
    return language.identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_file_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as compressed token shards and check what reads back."""
    path = run_dir(spark, "token-store")
    token_store.write_tokens(read_table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates that it belongs to."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of the benchmark that stands in a document, word for word or nearly so."""
    return decontaminate.find_passages(read_table(spark, tables_dir, "documents"),
                                       read_table(spark, tables_dir, "benchmark"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which one is kept of those with the same text."""
    return exact_dedup.find_copies(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("sha256").alias("text_sha256"))


def strongest_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"), least=30, most=2000)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where credentials stand in each document, with counts and a digest of the three general kinds."""
    general = ["assign", "access", "hex"]
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return secrets.find_secrets(read_table(spark, tables_dir, "documents")).select(
        "doc_id", *map(of_kind, general),
        F.sha2(joined(F.filter("spans", lambda x: x["kind"].isin(*general))), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
