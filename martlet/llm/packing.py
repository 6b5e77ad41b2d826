"""Packing documents into fixed-length training sequences by multiway differencing.

A document's ids are cut into whole sequences and shorter pieces.  The pieces of
some hundred sequences are then divided into near-equal windows by the
Karmarkar-Karp method: of all partial partitions, the two with the largest
spread are merged, the fullest windows of one with the emptiest of the other,
until one partition is left.  If its fullest window exceeds the capacity, the
number of windows rises and the division starts again.

Each input partition is packed where it is read, without a shuffle.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.subwords import encode, read_ranks
from martlet.sources.tables import read_table

END_ID = 1
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")
_COLUMNS = [part.split()[0] for part in PIECES.split(", ")]


def cut(tokens: int, capacity: int, most: int) -> list[tuple[int, int]]:
    """(start, length) of whole sequences, then of near-equal pieces of at most ``most``."""
    whole = tokens // capacity * capacity
    parts = -(-(tokens - whole) // most)
    ends = [whole + (tokens - whole) * k // max(parts, 1) for k in range(parts + 1)]
    return [(at, capacity) for at in range(0, whole, capacity)] + \
        [(a, b - a) for a, b in zip(ends, ends[1:])]


def near_equal_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Indices of ``sizes`` in windows whose sums are near equal and within ``capacity``."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        partition = _difference(sizes, windows)
        if not partition or partition[0][0] <= capacity:
            return [_members(tree) for _, tree in partition]
        windows += max(1, windows // 100)


def _difference(sizes: list[int], windows: int) -> list[tuple[int, object]]:
    """(sum, tree of members) of each window that isn't empty, the fullest first."""
    heap = [(-size, i, [(size, i)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    tie = len(sizes)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        # Windows that one side leaves empty take the other's fullest; the rest meet
        # in opposite order.
        shared = max(0, len(a) + len(b) - windows)
        both = [(x[0] + y[0], (x[1], y[1]))
                for x, y in zip(a[len(a) - shared:], reversed(b[len(b) - shared:]))]
        merged = sorted(a[:len(a) - shared] + b[:len(b) - shared] + both, key=lambda x: -x[0])
        spread = merged[0][0] - (merged[-1][0] if len(merged) == windows else 0)
        heapq.heappush(heap, (-spread, tie, merged))
        tie += 1
    return heap[0][2] if heap else []


def _members(tree: object) -> list[int]:
    out, stack = [], [tree]
    while stack:
        x = stack.pop()
        if isinstance(x, tuple):
            stack.extend(x)
        else:
            out.append(x)
    return out


def _pack(docs: Iterable[tuple[int | None, np.ndarray]], capacity: int, most: int, group: int,
          first_id: int) -> Iterator[tuple]:
    """Rows of ``PIECES``; loose pieces wait until they fill ``group`` sequences."""
    sequence, loose, held = first_id, [], 0

    def divided() -> Iterator[tuple]:
        nonlocal sequence
        for window in near_equal_windows([len(x[2]) for x in loose], capacity):
            offset = 0
            for i in sorted(window):
                doc, start, ids, tokens = loose[i]
                yield doc, start, len(ids), ids.tobytes(), tokens, sequence, offset
                offset += len(ids)
            sequence += 1

    for doc, ids in docs:
        for start, length in cut(len(ids), capacity, most):
            part = ids[start:start + length]
            if length == capacity:
                yield doc, start, length, part.tobytes(), len(ids), sequence, 0
                sequence += 1
            else:
                loose.append((doc, start, part, len(ids)))
                held += length
        if held >= group * capacity:
            yield from divided()
            loose, held = [], 0
    if loose:
        yield from divided()


def pack_documents(docs: DataFrame, *, capacity: int = 2048, most: int = 512, group: int = 128,
                   ranks: str | None = None) -> DataFrame:
    """Every document's pieces with their places in sequences of ``capacity`` ids.

    A document is its text's ids and then ``END_ID``; a null or empty text is
    that one id.  ``ids`` holds a piece's ids as little-endian unsigned 32-bit
    integers.  Rows of one ``sequence_id`` follow each other by ``offset`` from 0
    without gaps; the rest of a sequence is padding.  ``most`` bounds loose
    pieces: the smaller, the less padding and the more cuts.  Other columns of
    ``docs`` aren't read; repeated rows are packed as often as they occur.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def encoded():
            for batch in batches:
                for row in range(batch.num_rows):
                    text = batch.column(1)[row].as_py() or ""
                    yield batch.column(0)[row].as_py(), np.append(encode(vocabulary.value, text), np.uint32(END_ID))

        def table(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.binary() if c == "ids" else pa.int64() for c in _COLUMNS]
            return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], _COLUMNS)

        rows: list[tuple] = []
        for row in _pack(encoded(), capacity, most, group, TaskContext.get().partitionId() << 33):
            rows.append(row)
            if len(rows) == 2000:
                yield table(rows)
                rows = []
        if rows:
            yield table(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)


def packed_pieces_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids, each piece by its checksum."""
    return pack_documents(read_table(spark, base_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
