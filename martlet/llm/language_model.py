"""Scoring texts with a language model held in a log-frequency Bloom filter.

The model predicts each word from the one before it.  Counts of all words and of
all neighbouring pairs are quantised on a logarithmic scale; a count of level q is
stored by adding its n-gram to the filter with each number from 1 to q, and read by
probing 1, 2, 3 and so on until a probe fails.  Pairs are smoothed with the
probabilities of single words, and these leave the share of new words to any word
not seen.

The filter grows with the texts learned from, so no worker holds it whole.  It is cut
into segments by the n-grams' hashes.  Texts are read in slices; each slice sends its
n-grams to their segments and gets their counts back.

A word-frequency score with add-one smoothing is given beside it, from exact counts
that the segments hold too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.columns import id_fold
from martlet.llm.words import BLANK_BYTES, Words, byte_codes, column_words, mixed, run_starts
from martlet.session import stored
from martlet.sources.tables import read_table

PROBES = 4
BITS_PER_ENTRY = 16  # 0.24 % false positives with four probes
RATIO = 1.25  # of neighbouring count levels
_CODES = byte_codes(BLANK_BYTES)
_END = np.uint64(1)  # the token that ends a text, and so comes before the next
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SLICE = 1 << 22  # bytes of text
_SEGMENT = 1 << 25  # bytes of text for each segment, at most
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LEAST_BITS = 8  # of a hash that name its segment


def _places(h: np.ndarray, level: np.ndarray, bits: int) -> np.ndarray:
    x = mixed(h ^ (level.astype(np.uint64) * _STEP))
    step = (x >> np.uint64(32)) | np.uint64(1)
    return (x[:, None] + np.arange(PROBES, dtype=np.uint64) * step[:, None]) % np.uint64(bits)


def build_filter(h: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The bytes of a Bloom filter of n-grams (by their hashes) and their counts.

    It takes ``BITS_PER_ENTRY`` for each level of each n-gram.
    """
    level = level_of(n)
    bits = np.zeros(max(1, int(level.sum()) * BITS_PER_ENTRY // 8) * 8, np.uint8)
    for k in range(1, int(level.max(initial=0)) + 1):
        h, level = h[level >= k], level[level >= k]
        bits[_places(h, np.full(len(h), k), len(bits)).ravel()] = 1
    return np.packbits(bits, bitorder="little")


def read_levels(bits: np.ndarray, h: np.ndarray) -> np.ndarray:
    """The level of each n-gram's count, 0 if it isn't there."""
    level, live = np.zeros(len(h), np.uint8), np.arange(len(h))
    while live.size and len(bits):
        place = _places(h[live], level[live] + np.uint8(1), len(bits) * 8)
        held = (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1
        live = live[held.all(axis=1)]
        level[live] += 1
    return level


def level_of(count: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(count) / math.log(RATIO) + 1e-9).astype(np.int64)


def count_of(level: np.ndarray) -> np.ndarray:
    """The middle of a level's counts; 0 for level 0."""
    level = level.astype(np.float64)
    return np.where(level > 0, RATIO ** (level - 0.5) * (level > 4) + RATIO ** (level - 1.0) * (level <= 4), 0.0)


def _tokens(w: Words) -> np.ndarray:
    """Hashes of the words and ends of a slice of texts, in order."""
    return mixed(np.insert(w.hashes, np.searchsorted(w.row, np.arange(w.rows), "right"), _END))


def _before(tokens: np.ndarray) -> np.ndarray:
    """The token before each; the last one is an end, as is the one before the first."""
    return np.roll(tokens, 1)


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Hashes, of 48 bits, of each token with the one before it."""
    return mixed((_before(tokens) * _STEP) ^ tokens) & ~np.uint64(0xFFFF)


def _dealt(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between neighbouring ``bounds``."""
    width = values.nbytes // max(1, len(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.py_buffer((bounds * width).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _bounds(h: np.ndarray, bits: int) -> np.ndarray:
    """Where each segment's part of sorted hashes begins, and their end."""
    first = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    return np.append(np.searchsorted(h, first), len(h))


def _short(pairs: np.ndarray) -> np.ndarray:
    """The five bytes of each pair's hash that its segment doesn't tell."""
    return pairs.view(np.uint8).reshape(-1, 8)[:, 2:7]


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _packed(token: np.ndarray) -> bytes:
    """Small numbers compressed, their high bytes apart from the low ones."""
    return pa.compress(token.astype(np.int32).view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, size: int) -> np.ndarray:
    flat = np.frombuffer(pa.decompress(data, size * 4, codec="zstd"), np.uint8)
    return np.ascontiguousarray(flat.reshape(4, -1).T).view(np.int32).ravel()


def _whole(column: pa.ChunkedArray, segment: int, bits: int) -> np.ndarray:
    """Pair hashes from their ``_short`` bytes."""
    short = _joined(column, np.uint8).reshape(-1, 5)
    out = np.zeros((len(short), 8), np.uint8)
    out[:, 2:7], out[:, 7] = short, segment >> (bits - 8)
    return out.view(np.uint64).ravel()


def _summed(h: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(h)
    h, begin = h[order], run_starts(h[order])
    return h[begin], np.add.reduceat(n[order], begin) if len(begin) else n


def _stored_alone(frame: DataFrame) -> DataFrame:
    """``stored``, without the shuffle files it came from: these are as large as the texts."""
    conf = frame.sparkSession.conf
    before = conf.get(_CLEANUP, "false")
    conf.set(_CLEANUP, "true")
    try:
        return stored(frame)
    finally:
        conf.set(_CLEANUP, before)


def learn(docs: DataFrame, bits: int) -> DataFrame:
    """A model of the texts of ``docs`` in up to 2 ** ``bits`` segments.

    Returns ``segment, word, n, filter, types, tokens``: a segment's sorted words with
    their exact counts, the filter of its words and pairs, and how many words it has.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in column_words(batch.column(0), _CODES, _SLICE):
                tokens = _tokens(w)
                word, n = np.unique(tokens, return_counts=True)
                pair, times = np.unique(_pairs(tokens), return_counts=True)
                words, pairs = _bounds(word, bits), _bounds(pair, bits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(1 << bits)), _dealt(word, words), _dealt(n, words),
                     _dealt(_short(pair), pairs), _dealt(times, pairs)], ["segment", "word", "n", "pair", "times"])

    def build(group: pa.Table) -> pa.Table:
        segment = group["segment"][0].as_py()
        word, n = _summed(_joined(group["word"], np.uint64), _joined(group["n"], np.int64))
        pair, times = _summed(_whole(group["pair"], segment, bits), _joined(group["times"], np.int64))
        held = build_filter(np.concatenate((word, pair)), np.concatenate((n, times)))
        return pa.table({"segment": [segment], "word": [word.tobytes()], "n": [n.tobytes()],
                         "filter": [held.tobytes()], "types": [len(word)], "tokens": [int(n.sum())]})

    counted = docs.select("text").mapInArrow(count, "segment long, word binary, n binary, pair binary, times binary")
    return _stored_alone(counted.where((F.length("word") > 0) | (F.length("pair") > 0)).groupBy("segment").applyInArrow(
        build, "segment long, word binary, n binary, filter binary, types long, tokens long"))


def _read(docs: DataFrame) -> DataFrame:
    """Slices of texts: their ids, different words (sorted hashes), and tokens as places among these."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for w in column_words(batch.column(1), _CODES, _SLICE):
                word, token = np.unique(_tokens(w), return_inverse=True)
                ids = pa.ListArray.from_arrays(pa.array([0, w.rows], pa.int32()), batch.column(0).slice(w.first, w.rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), ids, pa.array([word.tobytes()]), pa.array([len(token)]),
                     pa.array([_packed(token)])], ["slice", "doc_id", "word", "size", "token"])
                number += 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        read, "slice long, doc_id array<long>, word binary, size long, token binary")


def _look_up(slices: DataFrame, model: DataFrame, bits: int) -> DataFrame:
    """For each slice and segment, exact counts of its words (``n``) and the filter's levels of
    its words and pairs, all in the order of their hashes."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                number, word, size, token = (c[i].as_py() for c in batch.columns)
                word = np.frombuffer(word, np.uint64)
                pair = np.unique(_pairs(word[_unpacked(token, size)]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(1 << bits)), pa.array(np.full(1 << bits, number)),
                     _dealt(word, _bounds(word, bits)), _dealt(_short(pair), _bounds(pair, bits))],
                    ["segment", "slice", "word", "pair"])

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        if not asked.num_rows:
            return pa.table({c: pa.array([], t) for c, t in (
                ("slice", pa.int64()), ("segment", pa.int64()), ("n", pa.binary()), ("words", pa.binary()),
                ("pairs", pa.binary()))})
        segment = asked["segment"][0].as_py()
        word, pair = _joined(asked["word"], np.uint64), _whole(asked["pair"], segment, bits)
        held, count, filled = (_joined(known[c], t) for c, t in (
            ("word", np.uint64), ("n", np.int64), ("filter", np.uint8)))
        n = np.zeros(len(word), np.int64)
        if len(held):
            place = np.minimum(np.searchsorted(held, word), len(held) - 1)
            n = np.where(held[place] == word, count[place], 0)
        ends = lambda c, width: np.cumsum([0, *(len(x) // width for x in asked[c].to_pylist())])
        words, pairs = ends("word", 8), ends("pair", 5)
        return pa.table({"slice": asked["slice"], "segment": asked["segment"], "n": _dealt(n, words),
                         "words": _dealt(read_levels(filled, word), words),
                         "pairs": _dealt(read_levels(filled, pair), pairs)})

    asked = slices.select("slice", "word", "size", "token").mapInArrow(
        ask, "segment long, slice long, word binary, pair binary") \
        .where((F.length("word") > 0) | (F.length("pair") > 0))
    return _stored_alone(asked.groupBy("segment").cogroup(model.groupBy("segment")).applyInArrow(
        answer, "slice long, segment long, n binary, words binary, pairs binary"))


def log_probabilities(word: np.ndarray, before: np.ndarray, pair: np.ndarray, tokens: int, types: int,
                      smoothing: float = 50.0) -> np.ndarray:
    """log10 of the probability of words after others, from the counts of both and of the pairs."""
    alone = np.where(word > 0, word, max(1, types)) / max(1, tokens + types)
    return np.log10(np.minimum((np.minimum(pair, before) + smoothing * alone) / (before + smoothing), 1.0))


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Scores of every text of ``docs`` by a model of the texts of ``training``.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``, one
    row per input row.  Tokens are words with A to Z in lower case, and an end.
    ``score`` is the model's log10 probability of the text; ``base_score`` sums
    log10((c + 1) / (N + V + 1)) over the tokens.  A null text is empty: only its
    end is scored.  Other columns of ``docs`` aren't read.
    """
    size = sum(d.agg(F.sum(F.octet_length("text"))).first()[0] or 0 for d in (docs, training))
    bits = max(_LEAST_BITS, (size // _SEGMENT).bit_length())
    model = learn(training, bits)
    tokens, types = model.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "types"))).first()

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("segment")
        token = _unpacked(texts["token"][0].as_py(), texts["size"][0].as_py())
        word = _joined(texts["word"], np.uint64)
        n = _joined(answers["n"], np.int64)[token]
        seen = count_of(_joined(answers["words"], np.uint8))[token]
        pair = np.unique(_pairs(word[token]), return_inverse=True)[1]
        logs = log_probabilities(seen, _before(seen), count_of(_joined(answers["pairs"], np.uint8))[pair], tokens, types)
        ends = np.flatnonzero(word[token] == mixed(np.array([_END]))) + 1
        begin = np.concatenate(([0], ends[:-1]))
        length = ends - begin
        return pa.table({
            "doc_id": texts["doc_id"].combine_chunks().flatten(), "n_tokens": length,
            "n_known": np.add.reduceat((n > 0).astype(np.int64), begin), "train_tokens": np.full(len(ends), tokens),
            "base_score": np.add.reduceat(np.log10(n + 1.0), begin) - length * math.log10(tokens + types + 1),
            "score": np.add.reduceat(logs, begin)})

    slices = stored(_read(docs))
    return slices.groupBy("slice").cogroup(_look_up(slices, model, bits).groupBy("slice")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def held_out(doc_id: Column) -> Column:
    """A seventh of the ids, kept from training; null ids are trained on."""
    return F.coalesce(id_fold(doc_id, 7) == 2, F.lit(False))


def scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them."""
    docs = read_table(spark, base_dir, "documents")
    return score_documents(docs, docs.where(~held_out(F.col("doc_id")))) \
        .withColumn("held_out", held_out(F.col("doc_id")))
