"""Find credentials in texts with a trigram index in front of the patterns.

Each rule is a regular expression. Its syntax tree tells which runs of three characters every match must
hold; that gives a Boolean query of trigrams. Each worker indexes the texts that it holds by the trigrams
that rules ask for, intersects the postings, and runs an expression only on the texts that are left. A rule
without such a trigram is run on every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from re import _parser as syntax

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern, and how long its ``group`` must be for a match to count."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


RULES = [
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("code_host", r"github_pat_[A-Za-z0-9_]{22,}"),
    Rule("code_host", r"glpat-[A-Za-z0-9_-]{20,}"),
    Rule("package_host", r"npm_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
    Rule("maps", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("mail", r"SG\.[A-Za-z0-9_-]{16,64}\.[A-Za-z0-9_-]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("login", r"://[^\s/:@]{1,64}:[^\s/:@]{3,64}@"),
]

#: Trigrams that one text must hold, of which each clause offers alternatives: all of (any of (all of trigrams)).
Query = list[list[frozenset[bytes]]]

MOST_STRINGS = 64  # more alternatives than that are not followed
STRETCH = 4 << 20  # bytes whose trigrams are looked up at once
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def strings_of(items: list) -> set[str] | None:
    """All strings that a piece of a pattern can match, in lower case; None if they are many."""
    found = {""}
    for kind, value in items:
        name = str(kind)
        if name == "LITERAL":
            one = {chr(value).lower()}
        elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            one = {chr(v).lower() for _, v in value}
        elif name == "SUBPATTERN":
            one = strings_of(value[-1])
        elif name == "BRANCH":
            each = [strings_of(branch) for branch in value[1]]
            one = None if None in each else set().union(*each)
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            one = strings_of(value[2])
            one = one and one | {""}
        else:
            one = None
        if one is None or len(found) * len(one) > MOST_STRINGS:
            return None
        found = {a + b for a, b in product(found, one)}
    return found


def trigram_query(items: list) -> Query:
    """What every match of a parsed pattern must hold; empty if nothing is sure."""
    query, run = [], {""}

    def close() -> None:
        if all(len(text.encode()) > 2 for text in run):
            texts = [text.encode() for text in run]
            query.append([frozenset(text[i:i + 3] for i in range(len(text) - 2)) for text in texts])

    for item in items:
        one = strings_of([item])
        if one is not None and len(run) * len(one) <= MOST_STRINGS:
            run = {a + b for a, b in product(run, one)}
            continue
        close()
        run = one or {""}
        kind, value = str(item[0]), item[1]
        if one is None and kind == "SUBPATTERN":
            query += trigram_query(value[-1])
        elif one is None and kind == "MAX_REPEAT" and value[0]:
            query += trigram_query(value[2])
    close()
    return query


def postings(texts: pa.Array, wanted: np.ndarray) -> dict[int, np.ndarray]:
    """For each wanted trigram that occurs, the numbers of the texts with it (A-Z count as a-z)."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    ends, found = offsets[1:] - offsets[0], []
    asked = np.zeros(1 << 24, bool)
    asked[wanted] = True
    for start in range(0, len(data), STRETCH):
        part = LOWER[data[start:start + STRETCH + 2]].astype(np.int32)
        codes = part[:-2] << 16 | part[1:-1] << 8 | part[2:]
        at = np.flatnonzero(asked[codes])
        text = np.searchsorted(ends, at + start, "right")
        whole = at + start + 3 <= ends[text]  # not across two texts
        found.append(np.unique(codes[at[whole]].astype(np.int64) << 32 | text[whole]))
    pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
    codes, starts = np.unique(pairs >> 32, return_index=True)
    return {int(code): rows & 0xFFFFFFFF for code, rows in zip(codes, np.split(pairs, starts[1:]))}


def candidates(query: Query, index: dict[int, np.ndarray], n: int) -> np.ndarray:
    """The numbers of the texts that satisfy ``query``."""
    left = np.arange(n)
    for clause in query:
        some = [np.zeros(0, np.int64)]
        for trigrams in clause:
            rows = left
            for trigram in trigrams:
                rows = np.intersect1d(rows, index.get(int.from_bytes(trigram, "big"), some[0]), assume_unique=True)
            some.append(rows)
        left = np.unique(np.concatenate(some))
    return left


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """All secrets of ``docs`` (doc_id, text): doc_id and spans, an array of kind, start and end.

    Matches of one rule don't overlap and are taken from the left; one that is too short is dropped and
    its text not searched again. Positions count characters from 0, without the end. Spans are ordered
    by start, then by rule. Every row gives one row, also those that repeat a doc_id; a null text counts
    as empty. Other columns are ignored.
    """
    queries = [trigram_query(list(syntax.parse(rule.pattern))) for rule in rules]
    wanted = np.array(sorted({int.from_bytes(t, "big") for q in queries for clause in q for each in clause for t in each}), np.int64)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [rule.compiled() for rule in rules]
        for batch in batches:
            texts, found = batch.column(1), [[] for _ in range(len(batch))]
            index = postings(texts, wanted)
            for nth, (rule, query, pattern) in enumerate(zip(rules, queries, patterns)):
                for row in candidates(query, index, len(batch)).tolist():
                    for match in pattern.finditer(texts[row].as_py()):
                        start, end = match.span(rule.group)
                        if end - start >= rule.least:
                            found[row].append((match.start(), nth, match.end()))
            spans = [[{"kind": rules[nth].kind, "start": start, "end": end} for start, nth, end in sorted(each)] for each in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(span))], names=["doc_id", "spans"])

    return (docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
            .mapInArrow(scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans array<struct<kind:string,start:long,end:long>>"))
