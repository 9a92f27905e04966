"""Find phrases whose words stand together far more often than their parts stand elsewhere.

Counts are kept as two sorted streams. In prefix order a phrase comes right after the phrases that it
begins with, in suffix order (words reversed) right after those that it ends with. One pass over each
stream therefore sees all shorter phrases beside a longer one, and no table of counts is held in memory.

The words from each place on, up to the longest phrase and the end of the piece, make one window.
Sorted windows hold the counts of all phrase lengths: a phrase stands as often as windows begin with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward.session import cut_lineage, stored

LONGEST = 4
STRETCH_BYTES = 1 << 20  # text whose windows are counted at once
RANKING_SHARES = 256  # parts in which the phrases of one language are ranked first
UNKNOWN_LANGUAGE = "und"

# What a byte is: part of a word (0), a space or tab (1), or the end of a piece (2).
KIND = np.zeros(256, np.uint8)
KIND[[0x20, 0x09]] = 1
KIND[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def stretches(texts: list[bytes]) -> Iterator[bytes]:
    """The texts as stretches of about ``STRETCH_BYTES``, none of which ends within a piece."""
    held, size = [], 0
    for text in texts:
        start = 0
        while len(text) - start > STRETCH_BYTES:  # a very long text is cut after a piece
            kinds = KIND[np.frombuffer(text, np.uint8, offset=start + STRETCH_BYTES)]
            end = start + STRETCH_BYTES + int(np.argmax(kinds == 2)) + 1 if (kinds == 2).any() else len(text)
            yield text[start:end]
            start = end
        held.append(text[start:])
        size += len(text) - start
        if size >= STRETCH_BYTES:
            yield b"\n".join(held)
            held, size = [], 0
    if held:
        yield b"\n".join(held)


def count_windows(text: bytes, lang: str) -> tuple[pa.Array, np.ndarray]:
    """The distinct windows of a stretch in prefix order, and how often each of them stands in it.

    A window is written as its first word, the language and its other words, each ended by a line feed,
    which no word holds. So everything that begins with the same words is side by side.
    """
    data = LOWER[np.frombuffer(text, np.uint8)]
    kind = KIND[data]
    inside = np.concatenate(([False], kind == 0, [False]))
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    if not len(starts):
        return pa.array([], pa.string()), np.zeros(0, np.int64)
    piece = np.cumsum(kind == 2, dtype=np.int32)[starts]
    offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[kind == 0])])
    coded = words.dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(1, len(order) + 1)
    vocabulary, code = coded.dictionary.take(pa.array(order)), rank[coded.indices.to_numpy()]
    # Codes keep the order of the words; 0 stands for none. Two halves of a window are numbered first.
    columns = [code]
    for k in range(1, LONGEST):
        later = np.zeros_like(code)
        later[:-k] = np.where(piece[k:] == piece[:-k], code[k:], 0)
        columns.append(later)
    base = len(order) + 1
    pairs, second = np.unique(columns[2] * base + columns[3], return_inverse=True)
    heads, first = np.unique(columns[0] * base + columns[1], return_inverse=True)
    found, times = np.unique(first * len(pairs) + second, return_counts=True)
    head, tail = heads[found // len(pairs)], pairs[found % len(pairs)]
    parts = [head // base, head % base, tail // base, tail % base]
    texts = [vocabulary.take(pa.array(p - 1, mask=p == 0)) for p in parts]
    return pc.binary_join_element_wise(texts[0], lang, *texts[1:], "", "\n", null_handling="skip"), times


def windows(docs: DataFrame) -> DataFrame:
    """Distinct windows per stretch of text, with their counts: key, n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column(0)).to_pylist():
                texts = batch.column(1).filter(pc.equal(batch.column(0), lang))
                for text in stretches([t.as_py() for t in texts]):
                    keys, times = count_windows(text, lang)
                    if len(keys):
                        yield pa.RecordBatch.from_arrays([keys, pa.array(times)], names=["key", "n"])

    lang = F.hex(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)))
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return docs.select(lang, text).mapInArrow(count, "key string, n long")


def phrase_counts(found: DataFrame, least: int) -> DataFrame:
    """All phrases that stand at least ``least`` times: lang, phrase (each word ended by a line feed), n.

    An empty phrase stands for each language and counts all of its words.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            split = pc.split_pattern(batch.column(0), "\n")
            offsets = split.offsets.to_numpy()
            flat = split.flatten().dictionary_encode()
            codes, sizes = flat.indices.to_numpy(), np.diff(offsets) - 1  # without the empty end
            parts = np.full((len(batch), LONGEST + 1), -1, np.int64)
            for k in range(LONGEST + 1):
                has = sizes > k
                parts[has, k] = codes[offsets[:-1][has] - offsets[0] + k]
            n = batch.column(1).to_numpy()
            langs, lang = np.unique(parts[:, 1], return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [flat.dictionary.take(pa.array(langs)), pa.array([""] * len(langs)),
                 pa.array(np.bincount(lang, n).astype(np.int64))], names=["lang", "phrase", "n"])
            changes = np.ones(len(batch), bool)
            changes[1:] = parts[1:, 0] != parts[:-1, 0]
            for length in range(1, LONGEST + 1):
                changes[1:] |= parts[1:, length] != parts[:-1, length]
                starts = np.flatnonzero(changes)
                total = np.add.reduceat(n, starts)
                # A phrase at either end of the batch may go on in the next one, so its part counts.
                keep = total >= least
                keep[[0, -1]] = True
                # A phrase's first row has all of its words: the language is the second part.
                keep &= parts[starts, length] >= 0
                rows = parts[starts[keep]]
                if len(rows):
                    words = [flat.dictionary.take(pa.array(rows[:, k])) for k in (0, *range(2, length + 1))]
                    yield pa.RecordBatch.from_arrays(
                        [flat.dictionary.take(pa.array(rows[:, 1])), pc.binary_join_element_wise(*words, "", "\n"),
                         pa.array(total[keep])], names=["lang", "phrase", "n"])

    ordered = found.repartitionByRange("key").sortWithinPartitions("key")
    return (ordered.mapInArrow(add_up, "lang string, phrase string, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == "")))


def beginnings(key: str) -> list[str]:
    """The keys of the shorter phrases that the phrase of ``key`` begins with, shortest first."""
    parts = key.split("\n")[:-1]
    return ["\n".join(parts[:k]) + "\n" for k in range(2, len(parts))]


def beside_shorter(counts: DataFrame, key: F.Column) -> DataFrame:
    """``counts`` with ``shorter``: the counts of the phrases that each begins with, in the order of ``key``.

    One pass over the sorted stream holds the phrases that the current one extends. A task may start among
    the extensions of a phrase; the counts of those, fewer than ``LONGEST`` per task, are looked up before.
    """
    stream = cut_lineage(counts.select(key.alias("key"), "lang", "phrase", "n")
                         .repartitionByRange("key").sortWithinPartitions("key"))
    first = stream.groupBy(F.spark_partition_id()).agg(F.min("key").alias("key")).collect()
    needed = [(k,) for k in {k for row in first for k in beginnings(row["key"])}]
    asked = F.broadcast(counts.sparkSession.createDataFrame(needed, "key string"))
    known = {row["key"]: row["n"] for row in stream.join(asked, "key", "left_semi").select("key", "n").collect()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            shorter = []
            for key, n in zip(batch.column(0).to_pylist(), batch.column(3).to_pylist()):
                if held is None:
                    held = [(k, known[k]) for k in beginnings(key)]
                while held and not key.startswith(held[-1][0]):
                    held.pop()
                shorter.append([times for _, times in held])
                held.append((key, n))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(shorter, pa.list_(pa.int64()))],
                                             names=["lang", "phrase", "n", "shorter"])

    return stream.mapInArrow(scan, "lang string, phrase string, n long, shorter array<long>")


# The cut of a phrase after its first k words that scores lowest, the smallest k of equal ones.
LOWEST_CUT = """array_min(transform(sequence(1, size(lefts)), k -> struct(
    cast(2000000 as decimal(7,0)) * cast(n as decimal(19,0))
        div (cast(lefts[k - 1] as decimal(19,0)) + cast(rights[size(rights) - k] as decimal(19,0))) as score,
    k, lefts[k - 1] as l, rights[size(rights) - k] as r)))"""


def collocations(docs: DataFrame, least: int = 30, most: int = 2000, absorbed: int = 80) -> DataFrame:
    """The ``most`` strongest phrases of 2 to 4 words per language, of those that stand ``least`` times.

    ``docs`` has lang (null: ``und``) and text (null: empty); other columns are ignored. A-Z are
    lower-cased; phrases don't reach over ``.,;:!?`` or a line end. Returns lang, rank from 1, phrase, a
    (its count), l and r (the counts of its two parts, at the cut that scores lowest), n (all words of the
    language) and score, 2,000,000 a / (l + r) rounded down. Equal scores rank by a, then by the phrase.
    A phrase is left out if ``absorbed`` percent of its places lie inside one longer phrase. Without words
    there are no rows.
    """
    # The windows are many more than the phrases: they are counted twice, for the ranges too, and not stored.
    found = stored(phrase_counts(windows(docs), least), "phrase-counts")
    words = found.where("phrase = ''").select("lang", F.col("n").alias("words"))
    counts = found.where("phrase <> ''")
    turned = F.concat("lang", F.array_join(F.reverse(F.split("phrase", "\n")), "\n"), F.lit("\n"))
    left = beside_shorter(counts, F.concat("lang", F.lit("\n"), "phrase")).withColumnRenamed("shorter", "lefts")
    right = beside_shorter(counts, turned).select("lang", "phrase", F.col("shorter").alias("rights"))
    phrases = cut_lineage(left.where("size(lefts) > 0").join(right, ["lang", "phrase"]))
    # A phrase stands at least as often as any longer one around it, so those with one word more decide.
    inner = F.expr(f"""filter(array(
        if(100 * n >= {absorbed} * element_at(lefts, -1), regexp_replace(phrase, '[^\\n]*\\n\\\\z', ''), null),
        if(100 * n >= {absorbed} * element_at(rights, -1), regexp_replace(phrase, '\\\\A[^\\n]*\\n', ''), null)), x -> x is not null)""")
    inside = phrases.where("size(lefts) > 1").select("lang", F.explode(inner).alias("phrase")).distinct()
    scored = (phrases.join(inside, ["lang", "phrase"], "left_anti").withColumn("cut", F.expr(LOWEST_CUT))
              .select("lang", F.expr("replace(rtrim('\\n', phrase), '\\n', ' ')").alias("phrase"), F.col("n").alias("a"),
                      "cut.l", "cut.r", "cut.score"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_SHARES))
    best = (scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order)))
            .where(F.col("rank") <= most)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most))
    return best.join(words, "lang").select(
        F.decode(F.unhex("lang"), "utf-8").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
        F.col("words").alias("n"), "score")
