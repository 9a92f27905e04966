"""Group near-duplicate documents by the bit distance of their SimHash fingerprints.

The 64 bits of a fingerprint are split into 32 segments of two bits, and the number of set bits per
segment places it on a grid. One differing bit changes one count by one, so the Manhattan distance of
two places is never more than the bit distance. The segments form `distance + 3` groups; fingerprints
within `distance` bits agree on all counts of at least three groups. They meet in the grid cells that
any three groups span, where the Manhattan bound and then the exact bit distance decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.operators.components import connected_components
from lakeward.session import cut_lineage

SEED = 42
EVEN_BITS = 0x5555555555555555
AGREEING_GROUPS = 3
CELL_ROWS = 20_000  # a grid cell with more fingerprints is compared in tiles by several workers
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a UTF-8 text over its word shingles; 0 if it has no word."""
    words = text.translate(LOWER).split()  # at ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for i in range(0, n, 1 << 16):
        hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts[i:i + (1 << 16)], ends[i:i + (1 << 16)])],
                          ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """The fingerprint of every document: doc_id, fingerprint (long). A null text counts as empty."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or b"", shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())],
                                             names=["doc_id", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
            .mapInArrow(compute, "doc_id long, fingerprint long"))


def place(fingerprint: np.ndarray) -> np.ndarray:
    """The set bits of the 32 segments: 0, 1 or 2, written in the segment's two bits as 00, 01 or 11.

    Written so, the bit distance of two places is their Manhattan distance.
    """
    even, next_bit = np.uint64(EVEN_BITS), fingerprint >> np.uint64(1)
    return ((fingerprint | next_bit) & even) | ((fingerprint & next_bit & even) << np.uint64(1))


PLACE = (f"((fingerprint | shiftright(fingerprint, 1)) & {EVEN_BITS}L)"
         f" | shiftleft(fingerprint & shiftright(fingerprint, 1) & {EVEN_BITS}L, 1)")


def cell_links(found: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the fingerprints of one cell as all links within ``distance`` would.

    Walks each component from its first member and compares only with fingerprints not reached yet,
    so a dense cluster of n near copies gives n - 1 links and few comparisons.
    """
    left, right = [], []
    rest = found
    while len(rest):
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            one = frontier.pop()
            near = np.bitwise_count(place(rest) ^ place(one)) <= distance
            near[near] = np.bitwise_count(rest[near] ^ one) <= distance
            if near.any():
                reached = rest[near]
                left.append(np.full(len(reached), one))
                right.append(reached)
                frontier.extend(reached)
                rest = rest[~near]
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints of ``prints`` within ``distance`` bits."""
    groups = distance + AGREEING_GROUPS
    masks = [sum(3 << (2 * s) for s in range(g, 32, groups)) for g in range(groups)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    spans = [signed(sum(masks[g] for g in chosen)) for chosen in combinations(range(groups), AGREEING_GROUPS)]
    at = prints.select("fingerprint", F.expr(PLACE).alias("place"))
    cells = at.select("fingerprint", F.posexplode(F.array(*[F.col("place").bitwiseAND(F.lit(m)) for m in spans]))
                      .alias("span", "counts")).withColumn("cell", F.xxhash64("span", "counts")).drop("span", "counts")
    # A crowded cell is cut into k parts; each pair of parts is a tile, so any two rows share one.
    crowded = (cells.groupBy("cell").agg(F.count("*").alias("n")).where(F.col("n") > CELL_ROWS)
               .select("cell", F.expr(f"cast(ceil(2 * n / {CELL_ROWS}) as int)").alias("k")))
    part = F.expr("cast(pmod(xxhash64(fingerprint, 1), k) as int)")
    tiled = (cells.join(crowded, "cell", "left").withColumn("part", part)
             .withColumn("tile", F.explode(F.expr(
                 "if(k is null, array(0), transform(sequence(0, k - 1), x -> least(part, x) * k + greatest(part, x)))")))
             .select("cell", "tile", "fingerprint"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []  # the rows of a cell that may go on in the next batch

        def linked(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            starts = np.flatnonzero(np.concatenate(([True], (rows[1:, :2] != rows[:-1, :2]).any(1))))
            sizes = np.diff(np.append(starts, len(rows)))
            prints, found = rows[:, 2].view(np.uint64), []
            pair = starts[sizes == 2]
            near = np.bitwise_count(prints[pair] ^ prints[pair + 1]) <= distance
            found.append((prints[pair[near]], prints[pair[near] + 1]))
            for i, n in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                found.append(cell_links(prints[i:i + n], distance))
            a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns], 1)
            if not len(rows):
                continue
            if held and (held[-1][-1, :2] != rows[0, :2]).any():
                yield from linked(np.concatenate(held))
                held = []
            changes = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(1))
            cut = int(changes[-1]) + 1 if len(changes) else 0
            if cut:
                yield from linked(np.concatenate([*held, rows[:cut]]))
                held = []
            held.append(rows[cut:])
        if held:
            yield from linked(np.concatenate(held))

    return (tiled.repartition("cell", "tile").sortWithinPartitions("cell", "tile")
            .mapInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose fingerprints differ in at most ``distance`` bits.

    Returns one row per document: doc_id, fingerprint (long) and component_id, the smallest doc_id
    reachable over any number of links. Documents without words share the fingerprint 0 and are
    linked like any other. Rows that repeat a doc_id are fingerprinted one by one. Columns besides
    doc_id and text are ignored.
    """
    found = cut_lineage(fingerprints(docs, shingle))
    prints = cut_lineage(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    labels = connected_components(links(prints, distance))
    roots = cut_lineage(prints.join(labels, F.col("fingerprint") == F.col("node"), "left")
                        .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))
    least = roots.groupBy("component").agg(F.min("first").alias("component_id"))
    return (found.join(roots.join(least, "component").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))
