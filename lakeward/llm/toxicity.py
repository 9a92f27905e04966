"""Score documents for toxicity with a weighted lexicon.

A term of the lexicon is the beginning of words, so it also finds their endings and compounds. Texts
are folded first: letters of other scripts that look Latin, and digits that stand for letters, become
those letters. One Aho-Corasick pass finds all terms; matches inside an exception phrase don't count.
The summed weights are normalised by the text's length and turned into a probability.

The lexicon is learned from labelled documents: a term enters if it occurs in so many toxic documents
and so few clean ones that chance cannot explain it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.session import stored

TRAINING_DOCS = 20_000
SHORTEST, LONGEST = 4, 12  # letters of a term
LEAST_DOCS = 3  # toxic documents that a term must occur in to be looked at
CANDIDATES = 20_000
CHANCE = 0.01  # of any term entering the lexicon by accident
MOST_CLEAN = 0.05  # clean documents with a term for each toxic one
SIZE_CLASSES = 1000

#: Cyrillic and Greek letters that look like the Latin letters below them, then digits used as letters.
LOOKALIKES = str.maketrans("авекмнорстухіјѕԁαεικνορτυχ013457",
                           "abekmhopctyxijsdaeiknoptuxoieast")
LOOKALIKES |= {0xFF41 + i: 97 + i for i in range(26)}  # full-width letters


def fold(text: str | None) -> str:
    return (text or "").lower().translate(LOOKALIKES)


@dataclass
class Lexicon:
    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    scale: float = 1.0
    offset: float = -3.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(fold(phrase)), None))
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        found.make_automaton()
        return found

    def evidence(self, text: str | None, terms: ahocorasick.Automaton) -> tuple[float, int]:
        """The weights of all matches by the length of the text, and the number of matches."""
        folded, hits, excused = fold(text), [], []
        if len(terms):
            for end, (length, weight) in terms.iter(folded):
                start = end - length + 1
                if start == 0 or not folded[start - 1].isalnum():
                    (excused if weight is None else hits).append((start, end, weight))
        if excused:
            hits = [h for h in hits if not any(a <= h[0] and h[1] <= b for a, b, _ in excused)]
        return sum(h[2] for h in hits) / (1 + math.log1p(folded.count(" ") / 100)), len(hits)

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.scale * evidence + self.offset))))


def word_counts(train: DataFrame) -> DataFrame:
    """In how many toxic and clean documents each folded word occurs: word, toxic, clean."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                folded = fold(text.as_py())
                blank = {ord(c): " " for c in set(folded) if not c.isalnum()}
                found[toxic].update(set(folded.translate(blank).split()))
            words = list(found[0] | found[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), pa.array([found[1][w] for w in words], pa.int64()),
                 pa.array([found[0][w] for w in words], pa.int64())], names=["word", "toxic", "clean"])

    return (train.select("text", "toxic").mapInArrow(count, "word string, toxic long, clean long")
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def choose_terms(docs: list, terms: list[str]) -> dict[str, float]:
    """Keep the terms whose link to toxic documents is no chance, with their log odds as weights.

    ``docs`` has for each training document whether it is toxic, its size class and its terms' numbers.
    Near copies are about as long as each other, so documents of one size class count once.
    """
    toxic = np.array([d.toxic for d in docs], bool)
    row = np.repeat(np.arange(len(docs)), [len(d.terms) for d in docs])
    term = np.array([t for d in docs for t in d.terms], np.int64)
    bad = toxic[row] if len(row) else np.zeros(0, bool)
    count = lambda which: np.bincount(which, minlength=len(terms))
    hits, clean = count(term[bad]), count(term[~bad])
    sizes = np.array([d.size for d in docs], np.int64)[row[bad]] if len(row) else term[:0]
    apart = count(np.unique(term[bad] * SIZE_CLASSES + sizes) // SIZE_CLASSES)
    rate = (toxic.sum() + 1) / (len(docs) + 2)
    sure = (apart * math.log(rate) + math.log(len(terms) + 1) < math.log(CHANCE)) & (clean <= hits * MOST_CLEAN)
    chosen: dict[str, int] = {}
    for i in sorted(np.flatnonzero(sure).tolist(), key=lambda i: len(terms[i])):
        shorter = next((t for n in range(SHORTEST, len(terms[i])) if (t := terms[i][:n]) in chosen), None)
        if shorter is None or hits[i] >= 0.9 * hits[chosen[shorter]]:  # else the shorter one says it all
            chosen.pop(shorter, None)
            chosen[terms[i]] = i
    return {t: math.log((hits[i] + 0.5) / (toxic.sum() + 1)) - math.log((clean[i] + 0.5) / ((~toxic).sum() + 1))
            for t, i in chosen.items()}


def fit(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCS) -> Lexicon:
    """Learn a lexicon from ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic), about ``most`` of them."""
    labels = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id")
              .agg(F.max(F.col("toxic").cast("int")).alias("toxic")))
    known = docs.select("doc_id").join(labels, "doc_id")
    # The same share of either side is taken before the join, so that few texts move.
    share = most / max(1, known.count())
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(min(1, share) * 1_000_000)
    train = stored(docs.select("doc_id", "text").where(chosen).join(labels.where(chosen), "doc_id")
                   .select("text", "toxic"), "toxicity-training")
    words = stored(word_counts(train), "toxicity-words")
    starts = words.select(F.explode(F.expr(
        f"transform(sequence({SHORTEST}, least({LONGEST}, greatest({SHORTEST}, length(word)))), n -> left(word, n))"
    )).alias("term"), "toxic", "clean")
    terms = [r.term for r in starts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where(f"toxic >= {LEAST_DOCS} and toxic > 4 * clean and length(term) >= {SHORTEST}")
             .orderBy(F.desc("toxic"), "term").limit(CANDIDATES).collect()]

    def incidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ahocorasick.Automaton()
        for i, term in enumerate(terms):
            found.add_word(term, (i, len(term)))
        found.make_automaton()
        for batch in batches:
            own, sizes = [], []
            for text in batch.column(0):
                folded = fold(text.as_py())
                sizes.append(int(30 * math.log1p(len(folded))))  # a class spans three per cent
                own.append(sorted({i for end, (i, n) in found.iter(folded)
                                   if end < n or not folded[end - n].isalnum()}) if terms else [])
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(sizes, pa.int32()), pa.array(own, pa.list_(pa.int32()))],
                                             names=["toxic", "size", "terms"])

    lexicon = Lexicon(choose_terms(train.mapInArrow(incidence, "toxic int, size int, terms array<int>").collect(), terms))
    if lexicon.weights:
        begins = F.lit(False)
        for term in lexicon.weights:
            begins = begins | F.startswith("word", F.lit(term))
        lexicon.exceptions = [r.word for r in words.where(begins & F.expr("toxic = 0 and clean > 0")).collect()]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = lexicon.automaton()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([lexicon.evidence(t.as_py(), found)[0] for t in batch.column(0)])],
                names=["toxic", "evidence"])

    rows = train.mapInArrow(weigh, "toxic int, evidence double").collect()
    lexicon.scale, lexicon.offset = calibrate([r.evidence for r in rows], [r.toxic for r in rows])
    return lexicon


def calibrate(evidence: list[float], toxic: list[int], steps: int = 30) -> tuple[float, float]:
    """Scale and offset of a logistic curve through the labels, by Newton's method with a small penalty."""
    x, y, w = np.stack([evidence, np.ones(len(evidence))], 1).reshape(-1, 2), np.array(toxic, float), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-(x @ w).clip(-30, 30)))
        slope = x.T @ (y - p) - 0.1 * w
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope).clip(-2, 2)
    return float(w[0]), float(w[1])


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The toxicity of every document: doc_id, score from 0 to 1, matches.

    A null text counts as empty. Only the text is looked at; other columns of ``docs`` are ignored, and
    rows that repeat a doc_id are scored one by one.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = lexicon.automaton()
        for batch in batches:
            found = [lexicon.evidence(t.as_py(), terms) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([lexicon.probability(e) for e, _ in found], pa.float64()),
                 pa.array([n for _, n in found], pa.int64())], names=["doc_id", "score", "matches"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(judge, "doc_id long, score double, matches long"))
