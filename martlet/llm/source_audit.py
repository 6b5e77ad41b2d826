"""How far the word use of each source of documents departs from that of others.

Words are counted by Arrow's own kernels: texts are lower-cased, split and
dictionary-encoded, and hash groupings count what each batch holds.  Spark adds the
partial counts up.  Columnar shards of terms then compare all sources of a language,
and the shares and divergences they compute are whole numbers, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.llm.columns import stored_alone
from martlet.sources.tables import read_table

#: What stands between terms, runs of letters a to z and non-ASCII characters.
BETWEEN_TERMS = r"[\x00-\x60\x7B-\x7F]+"
#: Shares are given in parts of this.
SCALE = 1_000_000_000
#: Added to each count, so that a term a source lacks has a share, too.
PRIOR = 2
#: Bytes of text that are split at once, and terms whose counts a task holds back.
BLOCK, HELD = 1 << 20, 1 << 19
#: Bytes of text whose terms are counted at once.
SLICE = 4 << 20
#: Counts that a task compares at once, on average: terms times sources.
CELLS = 1 << 20

COUNTS = "lang string, source string, term string, count long, docs long"
FOUND = "lang string, source string, part string, item string, value long"


def _parts(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """(row, text) in parts of about ``BLOCK`` bytes; longer texts are cut between terms."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    row = 0
    while row < len(texts):
        before = ends[row - 1] if row else 0
        stop = int(np.searchsorted(ends, before + BLOCK, "right"))
        if stop > row:
            yield np.arange(row, stop), texts.slice(row, stop - row)
            row = stop
            continue
        text, at = texts[row].as_buffer(), 0
        data = np.frombuffer(text, np.uint8)
        while at < len(data):
            rest = data[at + BLOCK:]
            gap = np.flatnonzero((rest < 0x41) | ((rest > 0x5A) & (rest < 0x61)) | ((rest > 0x7A) & (rest < 0x80)))
            end = at + BLOCK + int(gap[0]) if len(gap) else len(data)
            yield np.array([row]), pa.array([text.slice(at, end - at).to_pybytes()]).cast(pa.string())
            at = end
        row += 1


def _terms(texts: pa.Array) -> pa.Table:
    """(row, term, count) of a text column."""
    found = []
    for rows, part in _parts(texts):
        split = pc.split_pattern_regex(pc.ascii_lower(part), BETWEEN_TERMS)
        terms = pc.list_flatten(split).dictionary_encode()
        table = pa.table({"row": rows[pc.list_parent_indices(split).to_numpy()], "code": terms.indices})
        counted = table.group_by(["row", "code"]).aggregate([([], "count_all")])
        found.append(pa.table({"row": counted["row"], "term": pc.take(terms.dictionary, counted["code"]),
                               "count": counted["count_all"]}))
    whole = pa.concat_tables(found).group_by(["row", "term"]).aggregate([("count", "sum")])
    return whole.filter(pc.not_equal(whole["term"], "")).rename_columns(["row", "term", "count"])


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Whole rows of ``batch`` with about ``SLICE`` bytes of text, or one longer text."""
    ends = np.cumsum(pc.binary_length(batch.column(2)).fill_null(0).to_numpy())
    row = 0
    while row < batch.num_rows:
        stop = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + SLICE, "right")))
        yield batch.slice(row, stop - row)
        row = stop


def _added(tables: list[pa.Table]) -> pa.Table:
    """One row for each (lang, source, term) of ``tables``."""
    keys = ["lang", "source", "term"]
    counted = pa.concat_tables(tables).group_by(keys).aggregate([("count", "sum"), ("docs", "sum")])
    return counted.rename_columns([*keys, "count", "docs"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of (lang, source, text) rows; ``docs`` are rows that have the term.

    The memory this takes depends on ``SLICE`` and ``HELD``, not on how much text a batch has.
    """
    held, size = [], 0
    for part in (part for batch in batches for part in _slices(batch)):
        terms = _terms(part.column(2))
        rows = terms["row"].combine_chunks()
        held.append(_added([pa.table({"lang": part.column(0).take(rows), "source": part.column(1).take(rows),
                                      "term": terms["term"], "count": terms["count"], "docs": pa.repeat(1, len(rows))})]))
        size += len(held[-1])
        if size > 2 * HELD:
            held = [_added(held)]
            size = len(held[0])
        if size > HELD and len(held) == 1:
            yield from held.pop().to_batches()
            size = 0
    if held:
        yield from _added(held).to_batches()


def shares(count: np.ndarray, total: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * (count + PRIOR) / (total + PRIOR * terms)), without overflow."""
    below = total + PRIOR * terms
    whole, rest = np.divmod(count + PRIOR, below)
    for _ in range(3):  # three digits at a time
        more, rest = np.divmod(rest * 1000, below)
        whole = whole * 1000 + more
    return 1 + whole


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(key: tuple, sources: pa.Table, counts: pa.Table, top: int) -> pa.Table:
    """One shard of a language's terms: how far each two sources diverge on them, and the
    ``top`` terms that each source uses more than its language does."""
    names = sources["source"].combine_chunks()
    total, terms = (sources[c].to_numpy()[:, None] for c in ("total", "terms"))
    encoded = counts["term"].combine_chunks().dictionary_encode()
    table = np.zeros((len(names), len(encoded.dictionary)), np.int64)
    table[pc.index_in(counts["source"], names).to_numpy(), encoded.indices.to_numpy()] = counts["count"].to_numpy()
    share = shares(table, total, terms)
    overall = shares(table.sum(axis=0), total.sum(), terms[0])
    found = []
    for i, name in enumerate(names.to_pylist()):
        others = np.flatnonzero(np.arange(len(names)) != i)
        found.append(_rows(name, "pair", names.take(pa.array(others)),
                           divergence(share[i], share[others]).sum(axis=1)))
        high = np.flatnonzero((table[i] > 0) & (share[i] > overall))
        stands_out = _rows(name, "term", encoded.dictionary.take(pa.array(high)),
                           divergence(share[i], overall)[high])
        order = pc.sort_indices(stands_out, [("value", "descending"), ("item", "ascending")])
        found.append(stands_out.take(order[:top]))
    whole = pa.concat_tables(found)
    return whole.add_column(0, "lang", pa.repeat(key[0], len(whole)))


def _rows(source: str, part: str, items: pa.Array, values: np.ndarray) -> pa.Table:
    return pa.table({"source": pa.repeat(source, len(items)), "part": pa.repeat(part, len(items)),
                     "item": items, "value": values})


def divergences(docs: DataFrame, *, min_docs: int = 10, top: int = 10) -> DataFrame:
    """How each source differs in its words from the others of its language.

    A language keeps the terms that at least ``min_docs`` of its documents have.  Part
    ``pair`` gives each other source with the divergence from it, part ``term`` the
    ``top`` terms that the source uses more than its language as a whole.  Returns
    ``lang, source, part, item, value, rank``.

    Null texts, languages and sources count as empty.  A source without terms is
    compared, too.  The result has a row for each two sources of a language, so a
    language's list of sources must fit in a task.  Other columns aren't read.
    """
    filled = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = stored_alone(filled.mapInArrow(_count, COUNTS).groupBy("lang", "source", "term")
                          .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")))
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
    used = stored_alone(counts.join(kept.select("lang", "term"), ["lang", "term"]).drop("docs"))
    vocabulary = used.groupBy("lang").agg(F.count_distinct("term").alias("terms"))
    totals = used.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sources = stored_alone(filled.select("lang", "source").distinct()
                           .join(totals, ["lang", "source"], "left").join(vocabulary, "lang", "left").fillna(0))
    shards = (sources.agg(F.sum("terms")).first()[0] or 0) // CELLS + 1
    found = (sources.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).groupBy("lang", "shard")
             .cogroup(used.withColumn("shard", F.pmod(F.xxhash64("term"), F.lit(shards)).cast("int"))
                      .groupBy("lang", "shard"))
             .applyInArrow(lambda key, left, right: _compare((key[0].as_py(),), left, right, top), FOUND))
    ranked = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))


def divergences_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The divergences of all documents' sources."""
    return divergences(read_table(spark, base_dir, "documents"))
