"""Store a tokenised corpus as grammar-compressed shards and read documents back by position.

Each shard holds a run of whole documents in ascending doc_id order. Re-Pair compression replaces
frequent pairs of neighbouring ids by new symbols, again and again; the shard keeps one rule per new
symbol and the number of ids that it expands to. No pair spans two documents, and the shard keeps
where each document's symbols end. So ``read_parts`` finds the symbols of any stretch of a document by
adding up numbers, and expands only those.

The shards are the rows of a Parquet table, so any store that Spark writes to can hold them, and a
lost executor's shards are written again by Spark's own commit protocol.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeward.llm.tokens import encoder
from lakeward.session import stored

SHARD_TOKENS = 500_000  # a shard is closed once it holds as many; its last document is kept whole
LEAST_COUNT = 12  # a rule for a rarer pair takes more room in a compressed file than it saves
# worker, shard: position in the corpus. n_tokens: ids of all its documents. doc_ids: int64 each, with
# `no_id` holding the positions of null ids. ends: uint32, where each document's symbols end.
# rules: two uint32 for each new symbol, which are numbered from first_symbol; sizes: uint32, the ids that
# each expands to. symbols: uint32.
SHARDS = ("worker int, shard int, n_tokens long, doc_ids array<long>, ends binary, first_symbol long, "
          "rules binary, sizes binary, symbols binary")


def repair(ids: np.ndarray, last: np.ndarray, least: int = LEAST_COUNT) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Compress ``ids``; ``last`` marks the final id of each document, which joins no pair.

    Each round replaces every pair that occurs at least ``least`` times, the first of two that overlap,
    until no such pair is left. Returns symbols, their ``last`` marks, rules
    (left, right) and the first new symbol.
    """
    first = int(ids.max(initial=0)) + 1
    rules: list[np.ndarray] = []
    free = first
    newest = 0  # pairs of older symbols were counted in the round before
    while True:
        place = np.flatnonzero(~(last[:-1] | last[1:]) & ((ids[:-1] >= newest) | (ids[1:] >= newest)))
        keys = (ids[place].astype(np.uint64) << np.uint64(32)) | ids[place + 1]
        ordered = np.sort(keys)
        starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(ordered) else []
        counts = np.diff(np.append(starts, len(ordered)))
        pairs = ordered[starts][counts >= least] if len(ordered) else ordered
        if not len(pairs):
            break
        # A small hash table finds the rule of nearly every place; only pairs that share a slot are searched for.
        mix = lambda k: (k * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)
        slots = np.full(1 << 20, -1, np.int32)
        slots[mix(pairs)] = np.arange(len(pairs))
        rule = slots[mix(keys)]
        at = np.flatnonzero(rule >= 0)
        rule, keys = rule[at], keys[at]
        other = np.flatnonzero(pairs[rule] != keys)
        rule[other] = np.searchsorted(pairs, keys[other]).clip(max=len(pairs) - 1)
        exact = np.ones(len(at), bool)
        exact[other] = pairs[rule[other]] == keys[other]
        at, rule = place[at[exact]], rule[exact]
        # Of places that follow each other directly, every second one is taken.
        run = np.flatnonzero(np.concatenate(([True], np.diff(at) != 1)))
        taken = (np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0
        at, rule = at[taken], rule[taken]
        is_used = np.bincount(rule, minlength=len(pairs)) > 0
        used, rule = np.flatnonzero(is_used), (np.cumsum(is_used) - 1)[rule]
        ids = ids.copy()
        ids[at] = free + rule
        keep = np.ones(len(ids), bool)
        keep[at + 1] = False
        ids, last = ids[keep], last[keep]
        rules.append(np.stack((pairs[used] >> np.uint64(32), pairs[used] & np.uint64(0xFFFFFFFF)), 1))
        newest, free = free, free + len(used)
    table = np.concatenate(rules) if rules else np.zeros((0, 2))
    return ids, last, table.astype("<u4"), first


def rule_sizes(rules: np.ndarray, first: int) -> np.ndarray:
    """How many ids each rule's symbol expands to."""
    sizes: list[int] = []
    for left, right in rules.tolist():
        sizes.append((sizes[left - first] if left >= first else 1) + (sizes[right - first] if right >= first else 1))
    return np.array(sizes, "<u4")


def stretch(symbols: np.ndarray, first: int, rules: np.ndarray, sizes: np.ndarray, start: int, end: int) -> np.ndarray:
    """The ids from ``start`` to ``end`` of those that ``symbols`` stand for; expands no symbol outside."""
    while True:
        new = symbols >= first
        lengths = np.ones(len(symbols), np.int64)
        lengths[new] = sizes[symbols[new] - first]
        ends = np.cumsum(lengths)
        low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends - lengths, end, "left")
        before = int(ends[low] - lengths[low]) if low < high else 0
        symbols, new, start, end = symbols[low:high], new[low:high], start - before, end - before
        if not new.any():
            return symbols
        wider = np.repeat(symbols, 1 + new)
        at = (np.cumsum(1 + new) - 2)[new]
        wider[at], wider[at + 1] = rules[symbols[new] - first].T
        symbols = wider


def expansions(rules: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids that each rule stands for, joined, and where each begins (with the end of all)."""
    parts: list[bytes] = []
    for left, right in rules.tolist():
        parts.append((parts[left - first] if left >= first else left.to_bytes(4, "little"))
                     + (parts[right - first] if right >= first else right.to_bytes(4, "little")))
    starts = np.concatenate(([0], np.cumsum([len(p) // 4 for p in parts], dtype=np.int64)))
    return np.frombuffer(b"".join(parts), "<u4"), starts


def expand(symbols: np.ndarray, first: int, joined: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids that ``symbols`` stand for, and how many each does."""
    new = symbols >= first
    rule = np.where(new, symbols, first).astype(np.int64) - first
    lengths = np.ones(len(symbols), np.int64)
    lengths[new] = np.diff(starts)[rule[new]]
    begins = np.cumsum(lengths) - lengths
    out = np.empty(int(lengths.sum()), "<u4")
    out[begins[~new]] = symbols[~new]
    own = lengths[new]
    steps = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
    out[np.repeat(begins[new], own) + steps] = joined[np.repeat(starts[rule[new]], own) + steps]
    return out, lengths


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0,
                 shard_tokens: int = SHARD_TOKENS) -> None:
    """Tokenise ``docs`` (doc_id, text) and write them to ``path`` in ascending doc_id order.

    Each document ends with ``end_id``. A null text counts as empty, a null doc_id sorts first, and
    rows that repeat a doc_id are stored one after the other. Other columns are ignored.
    """
    end = end_id.to_bytes(4, "little")

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, worker, shard = encoder(tokenizer_path).encode, TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        texts: list[bytes] = []
        held = 0

        def closed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            last = np.zeros(len(ids), bool)
            last[np.cumsum([len(t) // 4 for t in texts]) - 1] = True
            symbols, last, rules, first = repair(ids, last)
            ends = (np.flatnonzero(last) + 1).astype("<u4")
            row = {"worker": worker, "shard": shard, "n_tokens": len(ids), "doc_ids": doc_ids,
                   "ends": ends.tobytes(), "first_symbol": first, "rules": rules.tobytes(), "sizes": rule_sizes(rules, first).tobytes(),
                   "symbols": symbols.astype("<u4").tobytes()}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("worker", pa.int32()), ("shard", pa.int32()), ("n_tokens", pa.int64()),
                ("doc_ids", pa.list_(pa.int64())), ("ends", pa.binary()), ("first_symbol", pa.int64()),
                ("rules", pa.binary()), ("sizes", pa.binary()), ("symbols", pa.binary())]))

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                texts.append(encode(text.as_py() or "") + end)
                held += len(texts[-1]) // 4
                if held >= shard_tokens:
                    yield closed()
                    doc_ids, texts, held, shard = [], [], 0, shard + 1
        if texts:
            yield closed()

    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     # The hash deals rows without a doc_id, or with the same one, to several tasks.
     .repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id")
     .mapInArrow(shards, SHARDS).write.option("compression", "zstd").parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read every document of a token store: doc_id, start, n_tokens, ids.

    ``start`` counts the ids of all documents before it, ``ids`` are little-endian unsigned 32-bit.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                first = row["first_symbol"]
                joined, starts = expansions(np.frombuffer(row["rules"], "<u4").reshape(-1, 2), first)
                symbols, n = np.frombuffer(row["symbols"], "<u4"), row["start"]
                ids, lengths = expand(symbols, first, joined, starts)
                ends = np.cumsum(lengths)[np.frombuffer(row["ends"], "<u4") - 1].tolist()
                found = [(doc_id, n + begin, end - begin, ids[begin:end].tobytes())
                         for doc_id, begin, end in zip(row["doc_ids"], [0, *ends], ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                    names=["doc_id", "start", "n_tokens", "ids"])

    shards = spark.read.schema(SHARDS).parquet(path)
    # Prefix sums in two steps, so that the one unpartitioned window has a row per worker, not per shard.
    earlier = lambda w: F.coalesce(F.sum("n_tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    workers = (shards.groupBy("worker").agg(F.sum("n_tokens").alias("n_tokens"))
               .select("worker", earlier(Window.orderBy("worker")).alias("worker_start")))
    places = (shards.select("worker", "shard", "n_tokens")
              .withColumn("within", earlier(Window.partitionBy("worker").orderBy("shard")))
              .join(workers, "worker").select("worker", "shard", F.expr("worker_start + within").alias("start")))
    places = stored(places, "shard-places")  # the join then knows their size, and the shards can stay in place
    return (shards.join(places, ["worker", "shard"])
            .select("start", "doc_ids", "ends", "first_symbol", "rules", "symbols")
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary"))


def read_parts(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """Read chosen documents of a token store, or stretches of them.

    ``wanted`` has the columns doc_id, first and n_tokens: how many ids to read, from which place in the
    document on. A null ``first`` stands for the beginning, a null ``n_tokens`` for all that follows. Returns
    doc_id, first and ids for each different row and document: none where the store lacks the doc_id, and no
    ids beyond a document's end. Only shards that hold a wanted document are opened, and only the symbols
    of the stretch are expanded.
    """
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rules, sizes, ends, symbols = (np.frombuffer(row[k], "<u4") for k in ("rules", "sizes", "ends", "symbols"))
                found = []
                for part in row["parts"]:
                    own = symbols[ends[part["place"] - 1] if part["place"] else 0:ends[part["place"]]]
                    end = 1 << 62 if part["n_tokens"] is None else part["first"] + max(part["n_tokens"], 0)
                    ids = stretch(own, row["first_symbol"], rules.reshape(-1, 2), sizes, part["first"], end)
                    found.append((part["doc_id"], part["first"], ids.tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.binary()))],
                                                 names=["doc_id", "first", "ids"])

    shards = spark.read.schema(SHARDS).parquet(path)
    places = shards.select("worker", "shard", F.posexplode("doc_ids").alias("place", "doc_id"))
    wanted = wanted.select(F.col("doc_id").cast("long"), F.greatest(F.col("first").cast("long"), F.lit(0)).alias("first"),
                           F.col("n_tokens").cast("long"))
    # Distinct, so that a shard's list is bounded by the stretches that its documents have.
    chosen = (places.join(wanted.distinct(), "doc_id").groupBy("worker", "shard")
              .agg(F.collect_list(F.struct("place", "doc_id", "first", "n_tokens")).alias("parts")))
    return (shards.join(stored(chosen, "wanted-parts"), ["worker", "shard"])
            .select("ends", "first_symbol", "rules", "sizes", "symbols", "parts")
            .mapInArrow(parts, "doc_id long, first long, ids binary"))
