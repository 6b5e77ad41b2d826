"""Language identification with error-correcting output codes.

Each language has a codeword; for each bit, a binary classifier over hashed byte
n-grams tells the languages with a 1 there from those with a 0.  A text's language
is the one whose codeword costs the classifiers' margins least, each bit weighted
by how well its classifier separates the training documents' n-grams.  A text that
two languages explain almost equally well is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.columns import id_fold
from martlet.sources.tables import read_table

BUCKETS = 1 << 14
GRAM = 3
UNKNOWN = "und"
_BLOCK = 1 << 20
#: Bytes of words: ASCII letters in lower case, anything beyond ASCII; the rest is blank.
_LETTERS = np.array([b + 32 if 65 <= b < 91 else b if 97 <= b < 123 or b > 127 else 32
                     for b in range(256)], np.uint32)


class Model(NamedTuple):
    languages: list[str]
    codes: np.ndarray  # languages x bits, -1 or 1
    weights: np.ndarray  # buckets x bits: log-odds of each n-gram
    trust: np.ndarray  # of each bit


def _gram_counts(text: str) -> np.ndarray:
    """How often each n-gram bucket occurs in a whole text."""
    data = text.encode("utf-8", "replace")
    total = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(data), _BLOCK):  # parts overlap by all but one byte of an n-gram
        raw = np.frombuffer(data, np.uint8, min(_BLOCK + GRAM - 1, len(data) - at), at)
        b = np.concatenate(([32], _LETTERS[raw], [32])).astype(np.uint32)
        h = b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA77) + b[2:] * np.uint32(0xC2B2AE3D)
        h = (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        blank = (b[:-2] == 32) & (b[1:-1] == 32)
        total += np.bincount((h >> np.uint32(18))[~blank], minlength=BUCKETS)
    return total


def codewords(languages: int) -> np.ndarray:
    """-1 or 1, languages x bits: every way to split up to 6 languages, else 15 log2(n) random ones."""
    if languages < 2:  # nothing to tell apart
        return np.ones((languages, 0))
    if languages <= 6:
        splits = [[1] + [1 if bits >> i & 1 else -1 for i in range(languages - 1)]
                  for bits in range(2 ** (languages - 1) - 1)]
        return np.array(splits, float).T
    bits = int(15 * np.log2(languages))
    draws = np.random.default_rng(languages).random((bits, languages)).argsort(axis=1)
    return np.where(draws < languages // 2, 1.0, -1.0).T


def fit(docs: DataFrame, *, max_per_language: int = 5000) -> Model:
    """Learn from the texts and languages of ``docs``.

    Of each language, ``max_per_language`` documents are used on average, chosen
    by their ids' hash.  Rows without a text or language count for nothing; with
    no rows at all, every text is of unknown language.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = dict(known.groupBy("lang").count().collect())  # a row per language
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, max_per_language / n).otherwise(share)
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("sample")), F.lit(1 << 20)) / (1 << 20)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                lang = batch.column(0)[row].as_py()
                found[lang] = found.get(lang, 0) + _gram_counts(batch.column(1)[row].as_py())
        for lang, n in found.items():
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used)), pa.array(used), pa.array(n[used])], ["lang", "gram", "n"])

    grams = (known.where(draw < share).select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    languages = sorted(counts)
    table = np.zeros((len(languages), BUCKETS))
    for lang, gram, n in grams.collect():  # at most languages x buckets
        table[languages.index(lang), gram] = n
    return _train(languages, table)


def _train(languages: list[str], table: np.ndarray) -> Model:
    codes = codewords(len(languages))
    # Languages weigh the same in a classifier, however many documents they have.
    p = (table + 0.1) / (table + 0.1).sum(axis=1, keepdims=True) if len(languages) else table
    weights, trust = [], []
    for bit in codes.T:
        one, zero = p[bit > 0].mean(axis=0), p[bit < 0].mean(axis=0)
        odds = np.clip(np.log(one / zero), -6, 6)
        weights.append(odds)
        trust.append(float(((one - zero) * odds).sum()))  # divergence of the two sides
    return Model(languages, codes, np.array(weights).reshape(-1, BUCKETS).T, np.array(trust))


def decode(model: Model, text: str | None, min_gap: float = 0.02) -> tuple[str, float, bool]:
    """(language, score from 0 to 1, ambiguous) of a whole text.

    ``und`` for a text without letters.  The score is the chosen codeword's share
    of probability; a lead of under ``min_gap`` over the next is ambiguous.
    """
    if not text or not model.languages or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0, False
    if len(model.languages) == 1:
        return model.languages[0], 1.0, False
    n = _gram_counts(text)
    used = np.flatnonzero(n)
    margins = n[used] @ model.weights[used]
    # Neighbouring n-grams overlap, so each adds a third of its evidence.
    loss = np.logaddexp(0, -model.codes * margins / GRAM) @ (model.trust / model.trust.sum())
    p = np.exp(loss.min() - loss)
    p /= p.sum()
    best, second = np.argsort(-p, kind="stable")[:2]
    return model.languages[best], float(p[best]), bool(p[best] - p[second] < min_gap)


def _predictor(spark: SparkSession, model: Model, min_gap: float):
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts):
        import pandas as pd

        return pd.DataFrame([decode(shared.value, t, min_gap) for t in texts],
                            columns=["lang_pred", "score", "ambiguous"])

    return predict


def identify(docs: DataFrame, model: Model, *, text: str = "text", min_gap: float = 0.02,
             into: str = "language") -> DataFrame:
    """``docs`` with a struct ``into`` of ``lang_pred``, ``score`` and ``ambiguous``."""
    return docs.withColumn(into, _predictor(docs.sparkSession, model, min_gap)(F.col(text)))


def held_out(doc_id: Column) -> Column:
    """A quarter of the ids, kept from training; null ids are trained on."""
    return F.coalesce(id_fold(doc_id, 4) == 2, F.lit(False))


def languages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, base_dir, "documents")
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "language.*")
