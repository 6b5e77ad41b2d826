"""Removing long byte strings that documents repeat, by merged Burrows-Wheeler transforms.

Every string of ``LENGTH`` bytes has an anchor: of its runs of ``ANCHOR`` bytes the
one with the least hash.  Equal strings have the same anchor at the same place, so
strings only need comparing within an anchor.  Neighbouring strings that share an
anchor form a stretch of text.

Equal stretches are found by their hashes.  Stretches that differ but share an anchor
may still have strings in common.  Each task transforms those of its documents (a
shard); shards with the same anchors then meet, and their transforms are merged: an
interleave of their rows is refined symbol by symbol, until the rows of a block agree
in their first ``LENGTH`` bytes.  Such a block is a repeated string.  No suffix is
sorted again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.columns import stored_alone
from martlet.llm.words import mixed, run_starts
from martlet.sources.tables import read_table

LENGTH, ANCHOR = 100, 32
#: Starts of strings that are hashed together; at most 1 << 24.
BLOCK = 1 << 20
#: Bytes of text whose transforms are merged together, on average.
MERGED = 1 << 17
#: Stretches of one anchor beyond which its strings are compared as hashes, too.
CROWDED = 4096
#: Ends each transformed string; UTF-8 has no such byte.
_END = 0xFF

_CODES = np.random.default_rng(20_250_101).integers(1, 1 << 63, 256, dtype=np.uint64) * 2 + 1
_BASE = 0x9E3779B97F4A7C15

PIECES = "anchor long, stretch long, doc_id long, check long, start int, n int"
SHARD = "bucket int, rows binary, doc_id array<long>, check array<long>, start array<int>, n array<int>, last array<int>"
SPANS = "doc_id long, check long, start int, end int"


@lru_cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hashes' base, and their inverses."""
    powers = np.full((2, BLOCK + LENGTH), _BASE, np.uint64)
    powers[1] = pow(_BASE, -1, 1 << 64)
    powers[:, 0] = 1
    return tuple(np.cumprod(powers, axis=1, dtype=np.uint64))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


def stretches(data: np.ndarray, bounds: np.ndarray, anchor: int = ANCHOR) -> Iterator[tuple[np.ndarray, ...]]:
    """(anchor, stretch, row, start, n) of texts that lie end to end in ``data``.

    A stretch is ``n`` strings that begin one byte apart, the first at ``start`` of its
    row; ``anchor`` and ``stretch`` are hashes of bytes.  Stretches also end at the
    borders of blocks, so that memory doesn't grow with a text.
    """
    powers, inverse = _powers()
    for low in range(0, len(data) - LENGTH + 1, BLOCK):
        part = data[low:low + BLOCK + LENGTH - 1]
        first, last = np.searchsorted(bounds, low, "right") - 1, np.searchsorted(bounds, low + len(part))
        ends = bounds[first:last + 1] - low
        end = np.repeat(ends[1:], np.diff(np.clip(ends, 0, len(part))))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_CODES[part] * powers[:len(part)], out=total[1:])
        runs = mixed((total[anchor:] - total[:-anchor]) * inverse[:len(part) - anchor + 1])
        place = np.uint64((1 << 24) - 1)
        at = _least(runs & ~place | np.arange(len(runs), dtype=np.uint64), LENGTH - anchor + 1) & place
        fits = np.arange(len(at)) + LENGTH <= end[:len(at)]
        new = np.r_[True, (at[1:] != at[:-1]) | ~fits[:-1]]
        begin = np.flatnonzero(new & fits)
        stop = np.flatnonzero(np.r_[new[1:] | ~fits[1:], True] & fits) + 1
        row = np.searchsorted(bounds, begin + low, "right") - 1
        yield (runs[at[begin].astype(np.int64)].view(np.int64),
               mixed((total[stop + LENGTH - 1] - total[begin]) * inverse[begin]).view(np.int64),
               row, (begin + low - bounds[row]).astype(np.int32), (stop - begin).astype(np.int32))


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A column's bytes and where each row begins and the last one ends."""
    column = column.cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def _cut(batches: Iterator[pa.RecordBatch], only_anchors: bool = False) -> Iterator[pa.RecordBatch]:
    """The stretches of (doc_id, check, text) rows."""
    for batch in batches:
        if not batch.num_rows:
            continue
        for anchor, stretch, row, start, n in stretches(*_bytes_of(batch.column(2))):
            if only_anchors:
                yield pa.RecordBatch.from_arrays([pa.array(anchor)], ["anchor"])
            else:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(stretch), batch.column(0).take(pa.array(row)),
                     batch.column(1).take(pa.array(row)), pa.array(start), pa.array(n)],
                    [c.split()[0] for c in PIECES.split(", ")])


def _strings(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.StructArray]:
    """The wanted stretches of (doc_id, check, text, listed) rows: bytes, bounds, rows, descriptions."""
    data, bounds = _bytes_of(batch.column(2))
    wanted = batch.column(3)
    row, fields = pc.list_parent_indices(wanted).to_numpy(), wanted.flatten()
    begin = bounds[row] + fields.field("start").to_numpy()
    size = fields.field("n").to_numpy() + LENGTH - 1
    ends = np.r_[0, np.cumsum(size)]
    return data[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], size)], ends, row, fields


def _cut_singly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The single strings of wanted stretches, each its own anchor."""
    for batch in batches:
        data, ends, rows, fields = _strings(batch)
        for anchor, stretch, at, start, n in stretches(data, ends, LENGTH):
            row = pa.array(rows[at])
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(stretch), batch.column(0).take(row), batch.column(1).take(row),
                 pa.array(start + fields.field("start").to_numpy()[at]), pa.array(n)],
                [c.split()[0] for c in PIECES.split(", ")])


def transform(data: np.ndarray, ends: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Burrows-Wheeler transforms of the strings of each bucket, one after the other.

    ``bucket`` must rise.  Returns the last symbols of the sorted rotations, and the
    rank of each rotation.  Every string gets an end symbol.
    """
    size = np.diff(ends) + 1
    begin = np.cumsum(size) - size
    text = np.full(int(size.sum()), _END, np.uint8)
    text[np.arange(len(data)) + np.repeat(np.arange(len(size)), size - 1)] = data
    ahead = np.arange(1, len(text) + 1)
    ahead[begin + size - 1] = begin  # a rotation goes on at its string's begin
    key, depth = text.astype(np.int64), 1
    while depth < 4:
        key, ahead, depth = key << 8 * depth | key[ahead], ahead[ahead], depth * 2
    key |= np.repeat(bucket, size) << 32
    # Ranks are places in the order; rotations that agree so far share the first one's.
    rank, tied, places = np.empty(len(text), np.int64), np.arange(len(text)), np.arange(len(text))
    while True:
        order = np.argsort(key, kind="stable")
        tied, first = tied[order], run_starts(key[order])
        times = np.diff(np.r_[first, len(key)])
        rank[tied] = np.repeat(places[first], times)
        again = np.repeat(times > 1, times)
        tied, places = tied[again], places[again]
        if not len(tied) or depth > 2 * size.max():
            break
        key = rank[tied] << 32 | rank[ahead[tied]]
        ahead, depth = ahead[ahead], depth * 2
    order = np.argsort(rank, kind="stable")
    rank[order] = np.arange(len(text))
    before = np.arange(-1, len(text) - 1)
    before[begin] = begin + size - 1
    return text[before[order]], rank


def _transform(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """A shard's transforms, one row for each bucket of anchors."""
    for batch in batches:
        data, ends, rows, fields = _strings(batch)
        bucket = fields.field("anchor").to_numpy() % buckets
        order = np.argsort(bucket, kind="stable")
        size = np.diff(ends)[order]
        sorted_ends = np.r_[0, np.cumsum(size)]
        data = data[np.arange(ends[-1]) + np.repeat(ends[:-1][order] - sorted_ends[:-1], size)]
        bucket = bucket[order]
        symbols, rank = transform(data, sorted_ends, bucket)
        fields, rows = fields.take(pa.array(order)), pa.array(rows[order])
        n = fields.field("n").to_numpy()
        begin = sorted_ends[:-1] + np.arange(len(n))
        edges = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(n) else np.empty(0, np.int64)
        lists = np.r_[edges, len(n)].astype(np.int32)
        cuts = np.r_[begin, len(symbols)][lists]
        last = rank[begin + n - 1] - np.repeat(cuts[:-1], np.diff(lists))
        listed = lambda values: pa.ListArray.from_arrays(pa.array(lists), values)
        yield pa.RecordBatch.from_arrays(
            [pa.array(bucket[edges].astype(np.int32)),
             pa.array([symbols[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
             *map(listed, (batch.column(0).take(rows), batch.column(1).take(rows), fields.field("start"),
                           fields.field("n"), pa.array(last.astype(np.int32))))],
            [c.split()[0] for c in SHARD.split(", ")])


def interleave(shards: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Merge transforms: for every row its block, and its row one symbol earlier.

    Rows of all shards are numbered through.  Two rows are in one block if their
    rotations begin with the same ``LENGTH`` bytes.
    """
    symbols = np.concatenate(shards)
    earlier, base = np.empty(len(symbols), np.int32), 0
    for shard in shards:
        order = np.argsort(shard, kind="stable")
        earlier[base + order] = np.arange(base, base + len(shard), dtype=np.int32)
        base += len(shard)
    # Four symbols at a time come before the rows as interleaved so far.
    word, back = symbols.astype(np.uint32), earlier
    for bits in (8, 16):
        word, back = word[back] << np.uint32(bits) | word, back[back]
    values, word = np.unique(word, return_inverse=True)
    word = word.astype(np.uint16 if len(values) <= 1 << 16 else np.uint32)
    merged, block = np.arange(len(symbols), dtype=np.int32), np.zeros(len(symbols), np.int32)
    for _ in range(LENGTH // 4):
        put = word.take(merged)
        order = np.argsort(put, kind="stable")
        put, before = put.take(order), block.take(order)
        merged = back.take(merged.take(order))
        np.cumsum((put[1:] != put[:-1]) | (before[1:] != before[:-1]), out=block[1:])
    of_row = np.empty_like(block)
    of_row[merged] = block
    return of_row, earlier


def _merge(group: pa.Table) -> pa.Table:
    """The spans of strings that stand earlier in another stretch of the group."""
    shards = [np.frombuffer(x.as_buffer(), np.uint8) for x in group["rows"]]
    block, earlier = interleave(shards)
    flat = {c: pc.list_flatten(group[c]).combine_chunks() for c in ("doc_id", "check", "start", "n", "last")}
    start, n, last = (flat[c].to_numpy() for c in ("start", "n", "last"))
    base = np.cumsum([0, *map(len, shards)])[:-1]
    row = last + np.repeat(base, pc.list_value_length(group["last"]).to_numpy())
    live, found = np.arange(len(n)), []
    for back in range(n.max(initial=0)):  # from each stretch's last string to its first
        live = live[n[live] > back]
        found.append((live, n[live] - 1 - back, block[row[live]]))
        row[live] = earlier[row[live]]
    stretch, offset, block = map(np.concatenate, zip(*found))
    document = _ranks(flat["doc_id"], flat["check"])
    place = document[stretch] << 32 | (start[stretch] + offset)
    first = np.full(block.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, block, place)
    again = place > first[block]
    stretch, offset = stretch[again], offset[again]
    order = np.lexsort((offset, stretch))
    stretch, offset = stretch[order], offset[order]
    joined = (stretch[1:] == stretch[:-1]) & (offset[1:] == offset[:-1] + 1)
    begin, end = np.flatnonzero(np.r_[True, ~joined][:len(stretch)]), np.flatnonzero(np.r_[~joined, True][:len(stretch)])
    of = pa.array(stretch[begin])
    return pa.table({"doc_id": flat["doc_id"].take(of), "check": flat["check"].take(of),
                     "start": start[stretch[begin]] + offset[begin],
                     "end": start[stretch[end]] + offset[end] + np.int32(LENGTH)})


def _ranks(*columns: pa.Array) -> np.ndarray:
    """Ranks of rows by ``columns``, nulls first; equal rows have equal ranks."""
    table = pa.table(dict(zip("ab", columns)))
    order = pc.sort_indices(table, [("a", "ascending"), ("b", "ascending")], null_placement="at_start").to_numpy()
    a, b = (table[c].take(pa.array(order)).to_pandas().to_numpy() for c in "ab")
    same = ((a[1:] == a[:-1]) | ((a[1:] != a[1:]) & (a[:-1] != a[:-1]))) & (b[1:] == b[:-1])
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(np.r_[0, ~same])[:len(order)]
    return ranks


def _first(pieces: DataFrame) -> DataFrame:
    """Each distinct stretch, where it stands first and how often it is found."""
    return pieces.groupBy("anchor", "stretch").agg(
        F.min(F.struct("doc_id", "check", "start")).alias("first"), F.max("n").alias("n"),
        F.count(F.lit(1)).alias("times"))


def _later(pieces: DataFrame, firsts: DataFrame) -> DataFrame:
    """The spans of all stretches but the first of each kind."""
    again = firsts.where("times > 1").select("anchor", "stretch", "first")
    return (pieces.join(again, ["anchor", "stretch"]).where(F.struct("doc_id", "check", "start") > F.col("first"))
            .select("doc_id", "check", "start", (F.col("start") + F.col("n") + LENGTH - 1).alias("end")))


def _joined(texts: DataFrame, rows: DataFrame, how: str = "inner") -> DataFrame:
    """``texts`` with one array of what ``rows`` holds on each of them."""
    ids = ("doc_id", "check")
    listed = rows.groupBy(*ids).agg(F.collect_list(F.struct(*(c for c in rows.columns if c not in ids))).alias("listed"))
    same = texts["doc_id"].eqNullSafe(listed["doc_id"]) & (texts["check"] == listed["check"])
    return texts.join(listed, same, how).select(texts["doc_id"], texts["check"], "text", "listed")


def find_repeats(texts: DataFrame) -> DataFrame:
    """(doc_id, check, start, end): spans of bytes that a string standing earlier covers.

    ``texts`` has ``doc_id, check, text``.  Earlier means a smaller ``doc_id`` (null is
    the smallest, ``check`` decides between equal ones) or an earlier start.
    """
    # What is joined is stored first: then a join of its own stage can split frequent keys.
    common = stored_alone(texts.mapInArrow(partial(_cut, only_anchors=True), "anchor long")
                          .groupBy("anchor").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("anchor"))
    pieces = stored_alone(texts.mapInArrow(_cut, PIECES).join(common, "anchor"))
    firsts = stored_alone(_first(pieces))
    shared = stored_alone(firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("stretches")).where("stretches > 1"))
    wanted = stored_alone(firsts.join(shared, "anchor").select(
        "first.doc_id", "first.check", "anchor", "first.start", "n", (F.col("stretches") > CROWDED).alias("crowded")))
    merged, crowded = (wanted.where(F.col("crowded") == x).drop("crowded") for x in (False, True))
    buckets = (merged.agg(F.sum(F.col("n") + LENGTH)).first()[0] or 0) // MERGED + 1
    shards = stored_alone(_joined(texts, merged).mapInArrow(partial(_transform, buckets=buckets), SHARD))
    singles = stored_alone(_joined(texts, crowded).mapInArrow(_cut_singly, PIECES))
    return (_later(pieces, firsts).unionByName(_later(singles, stored_alone(_first(singles))))
            .unionByName(shards.groupBy("bucket").applyInArrow(_merge, SPANS)))


KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the spans listed for them."""
    for batch in batches:
        data, bounds = _bytes_of(batch.column(2))
        row, spans = pc.list_parent_indices(batch.column(3)).to_numpy(), batch.column(3).flatten()
        # Numbered as if a byte lay between texts, so that no run goes on in the next.
        start, end = (bounds[row] + row + spans.field(c).to_numpy() for c in ("start", "end"))
        order = np.argsort(start, kind="stable")
        start, reach = start[order], np.maximum.accumulate(end[order])
        new = np.flatnonzero(np.r_[True, start[1:] > reach[:-1]][:len(start)])
        row, start, end = row[order][new], start[new], reach[np.r_[new[1:], len(start)] - 1][:len(new)]
        start, end = start - row, end - row
        edges = np.diff(np.r_[0, np.column_stack((start, end)).ravel(), len(data)])
        kept = data[np.repeat(np.arange(len(edges)) % 2 == 0, edges)]
        removed = np.bincount(row, end - start, batch.num_rows).astype(np.int64)
        ends = bounds - np.r_[0, np.cumsum(removed)]
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), batch.num_rows,
                                                 [None, pa.py_buffer(ends), pa.py_buffer(kept)])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.diff(bounds)), pa.array(removed),
             pa.array(np.bincount(row, minlength=batch.num_rows)), texts.cast(pa.binary())],
            [c.split()[0] for c in KEPT.split(", ")])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the bytes of strings of ``LENGTH`` bytes that stand earlier.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``, one row per input row; ``kept``
    is what is left of the UTF-8 text and may end within a character.  Null texts count as
    empty.  Rows that repeat both id and text are one document, and each gets its result.
    Other columns aren't read.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long"), F.crc32(text.cast("binary")).alias("check"), text.alias("text"))
    return _joined(texts, find_repeats(texts), "left").mapInArrow(_remove, KEPT)


def without_repeats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document, as counts and a digest."""
    return without_repeats(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
