"""Find passages of benchmark items in documents, with a few words changed, added or missing.

An item of m words may differ in k of them. Cut into k + 1 pieces, at least one piece must stand in
the document unchanged, so one Aho-Corasick pass over a document finds every place worth a look. Each
is then measured with Myers' bit-parallel edit distance, over words instead of letters. In scripts that
put no spaces between words every character counts as a word.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
#: Thai, Lao, Myanmar and Khmer with their vowel signs, kana, and Chinese characters.
UNSPACED = ("\u0e01-\u0e3a\u0e40-\u0e4e\u0e50-\u0e59\u0e81-\u0ece\u0ed0-\u0edf\u1000-\u1049\u1050-\u109f\u1780-\u17d3\u17e0-\u17e9"
            "\u3005-\u3007\u3041-\u309a\u309d-\u309f\u30a1-\u30fa\u30fc-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
            "\uff66-\uff9f\U00020000-\U0003ffff")
ONE_UNSPACED = re.compile(f"[{UNSPACED}]")
WORD_OR_UNSPACED = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+")
ERROR_SHARE = 0.2
LEAST_WORDS = 8  # shorter items must stand in a document word for word
BLOCK_CHARS = 20_000_000  # benchmark text that one pass over the documents looks for

Match = tuple[int | None, int, int, int]


def words_of(text: str | None) -> list[str]:
    """Lower-case words, or characters where a script has no spaces.

    Accents are composed first, so both ways to write them are equal.
    """
    text = unicodedata.normalize("NFC", text or "").lower()
    return (WORD_OR_UNSPACED if not text.isascii() and ONE_UNSPACED.search(text) else WORD).findall(text)


def distances(pattern: list[str], text: list[str], anchored: bool = False) -> list[int]:
    """Edit distance of ``pattern`` to the best run of ``text`` that ends at each word (Myers 1999).

    With ``anchored`` the run must begin where ``text`` does.
    """
    m, peq = len(pattern), {}
    for i, word in enumerate(pattern):
        peq[word] = peq.get(word, 0) | 1 << i
    full, top = (1 << m) - 1, 1 << (m - 1)
    up, down, score, found = full, 0, m, []
    for word in text:
        eq = peq.get(word, 0)
        vertical = eq | down
        diagonal = (((eq & up) + up) ^ up) | eq
        plus, minus = (down | ~(diagonal | up)) & full, up & diagonal
        score += bool(plus & top) - bool(minus & top)
        plus, minus = (plus << 1 | anchored) & full, minus << 1 & full
        up, down = (minus | ~(vertical | plus)) & full, plus & vertical
        found.append(score)
    return found


class Matcher:
    """Finds the items of one block of the benchmark in texts."""

    def __init__(self, items: list[tuple[int | None, str]], error_share: float, least_words: int):
        self.items, self.pieces = [], ahocorasick.Automaton()
        places: dict[str, list[tuple[int, int]]] = {}  # the item and where in it the piece ends
        for item_id, text in items:
            words = words_of(text)
            if not words:
                continue
            errors = min(int(error_share * len(words)), len(words) - 1) if len(words) >= least_words else 0
            cuts = [i * len(words) // (errors + 1) for i in range(errors + 2)]
            for a, b in zip(cuts, cuts[1:]):
                places.setdefault(f" {' '.join(words[a:b])} ", []).append((len(self.items), b))
            self.items.append((item_id, words, errors))
        for piece, where in places.items():
            self.pieces.add_word(piece, where)
        self.pieces.make_automaton()

    def matches(self, text: str | None) -> list[Match]:
        """Passages in ``text``: item_id, first word, words, and words that differ."""
        if not self.items:
            return []
        words = words_of(text)
        joined = f" {' '.join(words)} "
        ends, covered, found = None, {}, []
        for end, where in self.pieces.iter(joined):
            if ends is None:
                ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
            last = int(np.searchsorted(ends, end))  # the last word of the piece
            for item, until in where:
                item_id, own, errors = self.items[item]
                begin = last + 1 - until  # where the item would begin, up to `errors` words off
                if begin + len(own) // 2 < covered.get(item, -1):
                    continue
                low = max(0, begin - errors)
                near = words[low:begin + len(own) + errors]
                scores = distances(own, near)
                best = min(scores)
                if best > errors:
                    continue
                stop = scores.index(best) + 1
                back = distances(own[::-1], near[:stop][::-1], anchored=True)
                length = back.index(min(back)) + 1
                found.append((item_id, low + stop - length, length, best))
                covered[item] = low + stop
        return found


def blocks(benchmark: DataFrame, most_chars: int) -> Iterator[list[tuple[int | None, str]]]:
    """The benchmark's items in blocks of bounded size."""
    block, held = [], 0
    for row in benchmark.select("item_id", F.col("text").cast("string")).where("text is not null").toLocalIterator():
        block.append((row.item_id, row.text))
        held += len(row.text)
        if held >= most_chars:
            yield block
            block, held = [], 0
    yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE,
                  least_words: int = LEAST_WORDS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Passages of ``benchmark`` (item_id, text) in ``docs`` (doc_id, text).

    One row per passage: doc_id, item_id, first_word, n_words and edits, the words that differ, at most
    ``error_share`` of the item's. Items of fewer than ``least_words`` words are found only unchanged. Null
    texts, items without a word and other columns are ignored. A benchmark too large for a worker's memory is searched block by block,
    each against all documents.
    """
    def search(block: list[tuple[int | None, str]]) -> DataFrame:
        def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(block, error_share, least_words)
            for batch in batches:
                found = [(doc_id, *m) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                         for m in matcher.matches(text.as_py())]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)],
                                                     names=["doc_id", "item_id", "first_word", "n_words", "edits"])

        return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                .mapInArrow(look, "doc_id long, item_id long, first_word long, n_words long, edits long"))

    return reduce(DataFrame.union, map(search, blocks(benchmark, block_chars)))
