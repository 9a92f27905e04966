"""Pack tokenised documents into fixed-length training sequences without padding.

Harmonic packing sorts lengths into classes by reciprocals of the capacity: a document of over
capacity/(k+1) and at most capacity/k tokens belongs to class k, whose sequences take exactly k of them.
What is then still free in a sequence is filled with the beginning of the next document, so that only
documents that close a sequence are cut, and those longer than one.

Every worker fills sequences of its own. One sum over the workers' counts lines the numberings up: no
token moves between workers. What a worker holds at its end goes into full sequences too, and the last
tokens into a few shorter ones whose lengths are powers of two.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward.llm.tokens import encoder
from lakeward.session import stored

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "worker int, nth long, offset long")


class Piece(NamedTuple):
    """``length`` tokens of a document from ``start`` on; four bytes of ``ids`` each."""
    doc_id: int | None
    start: int
    length: int
    ids: bytes
    doc_tokens: int

    def part(self, start: int, length: int) -> Piece:
        return self._replace(start=self.start + start, length=length, ids=self.ids[4 * start:4 * (start + length)])


def fill(documents: Iterable[tuple[int | None, bytes]], capacity: int) -> Iterator[list[Piece]]:
    """Deal ``documents`` (doc_id and ids) to sequences; yields the pieces of each in order.

    At most one unfinished sequence of each class is held at a time.
    """
    classes: dict[int, list[Piece]] = defaultdict(list)
    closing: list[Piece] = []  # has its number of documents, and still ``room`` for more tokens
    room = 0
    for doc_id, ids in documents:
        whole = Piece(doc_id, 0, len(ids) // 4, ids, len(ids) // 4)
        start = 0
        while left := whole.length - start:
            length = min(left, room or capacity)
            piece = whole.part(start, length)
            start += length
            if room or length == capacity:
                closing.append(piece)
                room = room and room - length
            else:
                count = capacity // length
                classes[count].append(piece)
                if len(classes[count]) < count:
                    continue
                closing = classes.pop(count)
                room = capacity - sum(p.length for p in closing)
            if not room:
                yield closing
                closing = []
    rest = closing + [piece for count in sorted(classes) for piece in classes[count]]
    yield from concatenated(rest, capacity)


def concatenated(pieces: list[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Sequences of ``pieces`` one after the other: full ones, then shorter ones of powers of two."""
    total = sum(p.length for p in pieces)
    shorter = [1 << digit for digit in reversed(range(capacity.bit_length())) if total % capacity >> digit & 1]
    pieces = pieces[::-1]
    for room in [capacity] * (total // capacity) + shorter:
        sequence = []
        while room:
            piece = pieces.pop()
            if piece.length > room:
                pieces.append(piece.part(room, piece.length - room))
                piece = piece.part(0, room)
            sequence.append(piece)
            room -= piece.length
        yield sequence


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and deal them to sequences.

    Returns one row per piece: doc_id, start, length, ids (little-endian unsigned 32-bit integers),
    doc_tokens (with the end id), the worker, the place of the sequence among the worker's, and the offset
    in it. A null text counts as empty and has only the end id; documents that share a doc_id are packed
    one by one. Other columns of ``docs`` are ignored.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError(f"capacity must be a power of two, not {capacity}")
    end = end_id.to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, worker = encoder(tokenizer_path).encode, TaskContext.get().partitionId()
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                            ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("worker", pa.int32()),
                            ("nth", pa.int64()), ("offset", pa.int64())])
        as_batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
        documents = ((doc_id, encode(text.as_py() or "") + end) for batch in batches
                     for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)))
        rows, held = [], 0
        for nth, sequence in enumerate(fill(documents, capacity)):
            offset = 0
            for piece in sequence:
                rows.append((*piece, worker, nth, offset))
                offset += piece.length
            held += offset
            if held > 1 << 22:
                yield as_batch(rows)
                rows, held = [], 0
        if rows:
            yield as_batch(rows)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pieces, PIECES)


def assign_sequences(pieces: DataFrame) -> DataFrame:
    """Give each piece its sequence_id.

    ``pieces`` comes from ``token_pieces``, with any columns added or left out besides worker and nth. It
    is stored once, since the numbers hold only for one run of the tokeniser.
    """
    pieces = stored(pieces, "token-pieces")
    # One row per worker.
    before = Window.orderBy("worker").rowsBetween(Window.unboundedPreceding, -1)
    workers = (pieces.groupBy("worker").agg((F.max("nth") + 1).alias("n"))
               .select("worker", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    # Stored, so that the join knows its size: the pieces stay in place as long as it is small.
    return (pieces.join(stored(workers, "sequence-numbers"), "worker")
            .withColumn("sequence_id", F.expr("before + nth")).drop("worker", "nth", "before"))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenise and pack ``docs``; see ``token_pieces`` and ``assign_sequences``. Keeps the ids."""
    return assign_sequences(token_pieces(docs, tokenizer_path, capacity, end_id))


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences themselves: sequence_id, length and ids, from the packed pieces."""
    own = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # at most `capacity` pieces
    return (packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), own.alias("own"))
            .select("sequence_id", "length", F.expr(
                "aggregate(own, cast('' as binary), (all, x) -> concat(all, x.ids))").alias("ids")))
