"""Identify the language of documents with error-correcting output codes.

Each language has a codeword of bits. For each bit one binary classifier over hashed byte trigrams
says on which side a text lies, and how clearly. The language whose codeword has the smallest summed
loss wins, so single wrong bits are corrected; a text for which the runner-up is close is ambiguous.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm.sampling import about

BUCKETS = 1 << 14
TRAINING_DOCS = 20_000
CHUNK = 1 << 20
CLEAR_GRAMS = 40  # trigrams after which a text's evidence counts in full
UNKNOWN = "und"
#: Upper-case ASCII letters become lower-case; all else in ASCII but letters becomes a space.
LETTERS_ONLY = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(256)).lower()


def grams(text: str) -> np.ndarray:
    """How often each hashed byte trigram occurs in ``text``."""
    data = np.frombuffer((" " + text.lower() + " ").encode("utf-8", "replace").translate(LETTERS_ONLY), np.uint8)
    counts = np.zeros(BUCKETS)
    for i in range(0, len(data) - 2, CHUNK):
        part = data[i:i + CHUNK + 2].astype(np.uint32)
        code = (part[:-2] << np.uint32(16)) | (part[1:-1] << np.uint32(8)) | part[2:]
        counts += np.bincount((code * np.uint32(2654435761)) >> np.uint32(18), minlength=BUCKETS)
    return counts


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """A row of +1 and -1 for each of ``n`` languages; every column splits them differently.

    Up to five languages get every split there is, more get random halves, ten for each doubling.
    """
    if n <= 5:
        splits = [[1] + [1 if s >> i & 1 else -1 for i in range(n - 1)] for s in range((1 << (n - 1)) - 1)]
    else:
        pick, splits = random.Random(seed), []
        while len(splits) < 10 * n.bit_length():
            splits.append(pick.sample([1 if i % 2 else -1 for i in range(n)], n))
    return np.array(splits, float).reshape(-1, n).T


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # languages x bits
    weights: np.ndarray  # trigram buckets x bits

    def predict(self, text: str | None) -> tuple[str | None, float, bool]:
        """Language, score from 0 to 1, and whether the runner-up is close.

        The language is None if the text has letters but no language was learned.
        """
        if not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        if not self.languages:
            return None, 0.0, False
        counts = grams(text)
        n = counts.sum()
        margins = counts @ self.weights / n * min(n, CLEAR_GRAMS)
        losses = np.logaddexp(0, -self.codes * margins).sum(1)
        shares = np.exp(losses.min() - losses)
        shares /= shares.sum()
        best = int(shares.argmax())
        return self.languages[best], float(shares[best]), bool(len(shares) > 1 and np.sort(shares)[-2] > shares[best] / 2)


def fit(docs: DataFrame, most: int = TRAINING_DOCS) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang) whose lang is neither null nor ``und``, from about ``most`` of them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                found[lang] = found.get(lang, 0) + grams(text.as_py())
        for lang, counts in found.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used)), pa.array(used, pa.int32()), pa.array(counts[used].astype(np.int64))],
                names=["lang", "bucket", "n"])

    labelled = about(docs.where((F.col("lang") != UNKNOWN) & F.col("text").isNotNull()).select("doc_id", "text", "lang"), most)
    # At most one row for each language and bucket.
    rows = (labelled.select("text", "lang").mapInArrow(count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).collect())
    languages = sorted({r.lang for r in rows})
    shares = np.zeros((len(languages), BUCKETS))
    for r in rows:
        shares[languages.index(r.lang), r.bucket] = r.n
    shares /= shares.sum(1, keepdims=True)
    codes = codewords(len(languages)) if len(languages) > 1 else np.ones((len(languages), 1))
    side = lambda sign: np.stack([shares[codes[:, b] == sign].mean(0) if (codes[:, b] == sign).any()
                                  else np.full(BUCKETS, 1 / BUCKETS) for b in range(codes.shape[1])], 1)
    weights = np.log(side(1) + 1e-6) - np.log(side(-1) + 1e-6) if languages else np.zeros((BUCKETS, 1))
    return LanguageModel(languages, codes, weights)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every document: doc_id, lang_pred, score, ambiguous.

    A text that is null or has no letter is ``und`` with score 0. If the model knows no language, lang_pred
    is null for all other texts. Only the text is looked at; other
    columns of ``docs`` are ignored, and rows that repeat a doc_id are judged one by one.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column(1)]
            lang, score, close = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(close, pa.bool_())],
                names=["doc_id", "lang_pred", "score", "ambiguous"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(judge, "doc_id long, lang_pred string, score double, ambiguous boolean"))
