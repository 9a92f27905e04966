"""Find documents with the same text by deterministic block naming.

A text is cut into blocks of a fixed size. Equal blocks get equal integer names, given by sorting
the distinct blocks. Then neighbouring names are paired and each distinct pair is named in turn,
which halves a document's names, until one is left. Two documents end with the same name only if
their whole texts are equal: names are compared, never hashes, so there are no collisions.

Each worker first merges the equal blocks that it reads, so a block that a third of all documents
share reaches the sort once per worker.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.session import cut_lineage, stored

BLOCK_BYTES = 16384
MERGE_BYTES = 16 << 20  # blocks and their uses that a worker holds before it passes them on
USE_BYTES = 300  # what one use takes, its digest included
NAME_BUCKETS = 1 << 20  # distinct blocks are sorted within as many buckets
ONE_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def normalise(text: bytes) -> bytes:
    """Replace every run of ASCII white space by one space."""
    text = text.translate(ONE_SPACE)
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text


def merged_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Distinct blocks per worker, each with its uses: the row, the position and, at 0, the document."""
    use = pa.struct([("row", pa.int64()), ("pos", pa.int32()), ("blocks", pa.int32()), ("doc_id", pa.int64()),
                     ("sha256", pa.string())])
    schema = pa.schema([("worker", pa.int32()), ("local", pa.int64()), ("block", pa.binary()),
                        ("uses", pa.list_(use))])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = TaskContext.get().partitionId()
        row, named, held, size = worker << 40, 0, {}, 0

        def passed_on() -> pa.RecordBatch:
            local = range(named, named + len(held))
            return pa.RecordBatch.from_arrays([
                pa.array([worker] * len(held), pa.int32()), pa.array(local, pa.int64()),
                pa.array(held.keys(), pa.binary()), pa.array(held.values(), schema.field("uses").type)], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = normalise(text.as_py() or b"")
                digest, count = hashlib.sha256(text).hexdigest(), max(1, -(-len(text) // block_bytes))
                for pos in range(count):
                    block = text[pos * block_bytes:(pos + 1) * block_bytes]
                    uses = held.get(block)
                    if uses is None:
                        uses, size = held.setdefault(block, []), size + len(block) + 200
                    uses.append((row, pos, count, doc_id, digest) if pos == 0 else (row, pos, count, None, None))
                    size += USE_BYTES
                row += 1
                if size >= MERGE_BYTES:
                    yield passed_on()
                    named, held, size = named + len(held), {}, 0
        if held:
            yield passed_on()

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
            .mapInArrow(merge, "worker int, local long, block binary, uses array<struct<row:long, pos:int, "
                               "blocks:int, doc_id:long, sha256:string>>"))


def name_of(*key: str) -> Column:
    """An integer for each distinct ``key``: its rank among the sorted keys of its bucket."""
    bucket = F.pmod(F.xxhash64(*key), F.lit(NAME_BUCKETS))
    rank = F.dense_rank().over(Window.partitionBy(bucket).orderBy(*key))
    return rank.cast("long") * NAME_BUCKETS + bucket


def name_documents(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: row, doc_id, sha256 of the normalised text, and its identity.

    The identity (level, name) is the same for documents whose texts are equal once every run of
    ASCII white space is one space, and only for those. A null text counts as empty. ``row`` tells
    rows apart that share a doc_id. Columns of ``docs`` besides doc_id and text are ignored.
    """
    merged = stored(merged_blocks(docs, block_bytes), "text-blocks")
    names = merged.select("worker", "local", name_of("block").alias("name"))
    uses = merged.select("worker", "local", F.inline("uses"))
    parts = cut_lineage(uses.join(names, ["worker", "local"]).drop("worker", "local"))
    heads = parts.where("pos = 0").select("row", "doc_id", "sha256")
    parts, level = parts.select("row", "pos", "blocks", "name"), 0
    whole = parts.where("blocks = 1").select("row", F.lit(level).alias("level"), "name")
    parts = parts.where("blocks > 1")
    while not parts.isEmpty():
        level += 1
        pairs = (parts.groupBy("row", F.expr("pos div 2").cast("int").alias("pos"), F.expr("(blocks + 1) div 2").alias("blocks"))
                 .agg(F.max(F.expr("if(pos % 2 = 0, name, null)")).alias("left"),
                      F.coalesce(F.max(F.expr("if(pos % 2 = 1, name, null)")), F.lit(-1)).alias("right")))
        pairs = cut_lineage(pairs)
        names = pairs.select("left", "right").distinct().withColumn("name", name_of("left", "right"))
        parts = cut_lineage(pairs.join(names, ["left", "right"]).select("row", "pos", F.col("blocks").cast("int"), "name"))
        whole = whole.unionByName(parts.where("blocks = 1").select("row", F.lit(level).alias("level"), "name"))
        parts = parts.where("blocks > 1")
    return heads.join(whole, "row")


def find_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document the one that stands for its text: doc_id, keep_id, group_size, kept, sha256.

    Of equal texts the row with the smallest doc_id is kept; a null doc_id counts as the largest, and
    of rows that repeat a doc_id one is kept.
    """
    named = cut_lineage(name_documents(docs, block_bytes))
    groups = (named.groupBy("level", "name")
              .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"),
                   F.count("*").alias("group_size")))
    return (named.join(groups, ["level", "name"])
            .select("doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
                    (F.col("row") == F.col("first.row")).alias("kept"), "sha256"))
