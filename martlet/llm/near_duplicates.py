"""Near-duplicate documents by BagMinHash signatures.

A document is the multiset of its five-word shingles.  Every shingle owns Poisson
processes over its possible weights, cut into the levels [0,1), [1,2), [2,4),
[4,8) and so on; a document sees the points of a level below the shingle's count.
Points fall into registers at random, and each register keeps its earliest point.
Two documents agree in a register with the probability of their weighted Jaccard
similarity.  Points are only followed until all registers are filled, so a long
text costs little more than one point per shingle.

Registers are banded to find candidates; the multisets of candidates are then
compared exactly, and similar texts are joined into classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.lineage.graph import connected_components
from martlet.llm.columns import document_key, whole_row
from martlet.llm.words import BLANK_BYTES, byte_codes, column_words, mixed, run_starts
from martlet.session import run_folder, stored
from martlet.sources.tables import read_table

SHINGLE = 5
BANDS, ROWS = 20, 6
REGISTERS = BANDS * ROWS
#: Leaders of a bucket in the rounds before its blocks are compared.
LEADERS = (1, 8)
#: A block's size on average: texts, and bytes of their shingles.
BLOCK_TEXTS, BLOCK_BYTES = 512, 1 << 22
#: Bytes of text that are signed together, and points that are drawn at once.
SLICE, POINTS = 1 << 20, 1 << 20
_CODES = byte_codes(BLANK_BYTES)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(hashes: np.ndarray, row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of each run of five words; a text with fewer words is one shingle."""
    n = np.bincount(row, minlength=rows)
    begin = np.cumsum(n) - n
    total = hashes * np.uint64(1)
    ends = (begin + n)[row]
    for k in range(1, SHINGLE):
        at = np.arange(len(hashes)) + k
        inside = at < ends
        nxt = np.where(inside, hashes[np.minimum(at, len(hashes) - 1)] if len(hashes) else hashes, np.uint64(k))
        total = mixed(total + _STEP) ^ nxt
    place = np.arange(len(hashes)) - begin[row]
    kept = (place + SHINGLE <= n[row]) | (place == 0)
    return row[kept], mixed(total[kept])


def _uniform(bits: np.ndarray) -> np.ndarray:
    return ((bits >> np.uint64(11)).astype(float) + 1) / 2.0**53


def signatures(row: np.ndarray, shingle: np.ndarray, count: np.ndarray, rows: int) -> np.ndarray:
    """The earliest point in each register, rows x ``REGISTERS``; infinite without shingles.

    ``count`` is the number of times a row has a shingle, each pair given once.
    """
    best = np.full(rows * REGISTERS, np.inf)
    owner, seed, low, size, most = [], [], [], [], []
    level, below = 0, 0
    while (there := np.flatnonzero(count > below)).size:
        width = max(1, below)
        owner.append(row[there])
        seed.append(mixed(shingle[there] + np.array([level], np.uint64) * _STEP))
        low.append(np.full(there.size, below, float))
        size.append(np.full(there.size, width, float))
        most.append(count[there].astype(float))
        level, below = level + 1, below + width
    if not owner:
        return best.reshape(rows, REGISTERS)
    owner, seed, low, size, most = map(np.concatenate, (owner, seed, low, size, most))
    weight = np.bincount(row, weights=count, minlength=rows)
    with np.errstate(divide="ignore"):
        until = REGISTERS * (np.log(REGISTERS) + 3) / weight
    time, drawn = np.zeros(len(owner)), np.zeros(len(owner), np.uint64)
    live = np.arange(len(owner))
    while live.size:
        # Short texts need many points of each shingle; they are drawn in runs.
        run = int(np.clip(np.median((until[owner[live]] - time[live]) * size[live]) / 2, 1, min(64, max(1, POINTS // live.size))))
        number = drawn[live, None] + np.arange(1, run + 1, dtype=np.uint64)
        first = mixed(seed[live, None] + number * _STEP)
        gaps = -np.log(_uniform(first)) / size[live, None]
        at = np.cumsum(np.column_stack((time[live], gaps)), axis=1)[:, 1:]
        second = mixed(first ^ _STEP)
        seen = (at <= until[owner[live], None]) & (low[live, None] + _uniform(second) * size[live, None] <= most[live, None])
        register = owner[live, None] * REGISTERS + (mixed(second) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(best, register[seen], at[seen])
        time[live], drawn[live] = at[:, -1], number[:, -1]
        live = live[time[live] <= until[owner[live]]]
        if not live.size:  # rows with an empty register go on for twice as long, from the start
            short = np.isinf(best.reshape(rows, REGISTERS)).any(axis=1) & (weight > 0)
            until = np.where(short, until * 2, -1)
            live = np.flatnonzero(short[owner])
            time[live], drawn[live] = 0, 0
    return best.reshape(rows, REGISTERS)


def _bands(signature: np.ndarray) -> np.ndarray:
    """One hash for each band of registers."""
    bits = signature.view(np.uint64).reshape(len(signature), BANDS, ROWS)
    out = np.arange(BANDS, dtype=np.uint64) + np.zeros((len(signature), 1), np.uint64)
    for k in range(ROWS):
        out = mixed(out + _STEP) ^ bits[:, :, k]
    return mixed(out)


SIGNED = "key long, doc_id long, row long, words long, bands array<long>, shingles binary"


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signatures and shingles; ``words`` is a hash of the whole sequence of words."""
    first_row = TaskContext.get().partitionId() << 33
    for batch in batches:
        for w in column_words(batch.column(2), _CODES, SLICE):
            row, shingle = shingles(w.hashes, w.row, w.rows)
            order = np.lexsort((shingle, row))
            row, shingle = row[order], shingle[order]
            begin = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (shingle[1:] != shingle[:-1])]) \
                if len(row) else np.empty(0, np.int64)
            count = np.diff(np.r_[begin, len(row)])
            bands = _bands(signatures(row[begin], shingle[begin], count, w.rows)).view(np.int64)
            place = np.arange(len(w.hashes)) - np.searchsorted(w.row, w.row)
            whole = np.zeros(w.rows, np.uint64)
            np.add.at(whole, w.row, mixed(w.hashes + (place.astype(np.uint64) + np.uint64(1)) * _STEP))
            bounds = np.searchsorted(row, np.arange(w.rows + 1))
            short = (shingle >> np.uint64(32)).astype("<u4")  # still sorted within a text
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(w.first, w.rows), batch.column(1).slice(w.first, w.rows),
                 pa.array(first_row + np.arange(w.rows)), pa.array(whole.view(np.int64)),
                 pa.ListArray.from_arrays(np.arange(w.rows + 1) * BANDS, bands.ravel()),
                 pa.array([short[a:b].tobytes() for a, b in zip(bounds, bounds[1:])])],
                [c.split()[0] for c in SIGNED.split(", ")])
            first_row += w.rows


def similarities(texts: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of ``texts[left]`` with ``texts[right]``, left x right.

    A text is a sorted array of shingles, repeats counted: the second ``x`` of one
    text meets the second ``x`` of another.  Only what two texts share is laid out
    as a matrix, some columns at a time.
    """
    size = np.array([len(t) for t in texts])
    row, shingle = np.repeat(np.arange(len(texts)), size), np.concatenate(texts).astype(np.uint64)
    begin = run_starts(row.astype(np.uint64) << np.uint64(32) | shingle)
    repeat = np.arange(len(row)) - np.repeat(begin, np.diff(np.r_[begin, len(row)]))
    value = shingle << np.uint64(32) | repeat.astype(np.uint64)
    order = np.argsort(value, kind="stable")
    begin = run_starts(value[order])
    texts_with = np.diff(np.r_[begin, len(value)])
    row = row[order][np.repeat(texts_with > 1, texts_with)]
    texts_with = texts_with[texts_with > 1]
    column, ends = np.repeat(np.arange(len(texts_with)), texts_with), np.r_[0, np.cumsum(texts_with)]
    shared = np.zeros((len(left), len(right)), np.float32)
    width = max(1, (1 << 22) // len(texts))
    for first in range(0, len(texts_with), width):
        part = slice(ends[first], ends[min(first + width, len(texts_with))])
        has = np.zeros((len(texts), min(width, len(texts_with) - first)), np.float32)
        has[row[part], column[part] - first] = 1
        shared += has[left] @ has[right].T
    return shared / (size[left][:, None] + size[right] - shared)


def duplicate_classes(docs: DataFrame, *, threshold: float = 0.8) -> DataFrame:
    """The class of every document: ``key, doc_id, class_id, is_kept``, one row per input row.

    Texts with the same words (A to Z in either case) are one node; two nodes are
    linked if their shingle multisets have a weighted Jaccard similarity of
    ``threshold`` or more.  A class is everything linked directly or through
    others; ``class_id`` is its least id, and ``is_kept`` marks one row of it.
    Texts that share a band of registers are compared unless they are joined
    already, however many share it.  Null texts, and texts without words, resemble nothing and
    keep classes of their own.  Other columns aren't read.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near_duplicates", "signed")
    (docs.select(document_key(F.col("doc_id"), F.col("text")).alias("key"), F.col("doc_id").cast("long"), "text")
     .mapInArrow(_sign, SIGNED).write.parquet(folder))
    signed = spark.read.schema(SIGNED).parquet(folder)
    worded = signed.where(F.octet_length("shingles") > 0)
    labels = linked_components(worded, threshold)
    nodes = F.when(F.octet_length("shingles") > 0, F.col("words")).otherwise(-F.col("row") - 1)
    rows = signed.select("key", "doc_id", "row", nodes.alias("node")) \
        .join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")).drop("node")
    first = rows.groupBy("label").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    return rows.join(first, "label").select(
        "key", "doc_id", F.col("first.doc_id").alias("class_id"), (F.col("row") == F.col("first.row")).alias("is_kept"))


def linked_components(signed: DataFrame, threshold: float) -> DataFrame:
    """(node, label): the component of every word sequence that shares a band with another.

    First, a few leaders of every bucket are compared with its other texts; that
    joins nearly all copies of a common text at one comparison each.  Whatever is
    left in a bucket with more than one component is then compared in blocks, so
    no link between texts that share a band is lost.
    """
    one_of = signed.groupBy("words").agg(F.min("row").alias("row")).select("row")
    texts = signed.join(one_of, "row", "left_semi")
    members = texts.select("words", F.octet_length("shingles").alias("bytes"), F.explode("bands").alias("band"))
    members = stored(_unjoined(members.withColumn("label", F.col("words"))))
    texts = stored(texts.select("words", "shingles").join(members.select("words").distinct(), "words"))
    labels = texts.select(F.col("words").alias("node"), F.col("words").alias("label"))
    for compare in (*(partial(_to_leaders, leaders=n) for n in LEADERS), _in_blocks):
        links = stored(compare(members, texts, threshold))
        if links.isEmpty():
            continue
        joined = connected_components(links).select(F.col("node").alias("label"), F.col("label").alias("wider"))
        relabelled = lambda frame: frame.join(joined, "label", "left") \
            .withColumn("label", F.coalesce("wider", "label")).drop("wider")
        labels, members = stored(relabelled(labels)), stored(_unjoined(relabelled(members)))
    return labels


def _unjoined(members: DataFrame) -> DataFrame:
    """The ``members`` of buckets that hold more than one component."""
    labels = members.groupBy("band").agg(F.min("label").alias("least"), F.max("label").alias("most"))
    return members.join(labels.where("least <> most").select("band"), "band")


def _to_leaders(members: DataFrame, texts: DataFrame, threshold: float, leaders: int) -> DataFrame:
    """(src, dst) labels of texts similar to one of the ``leaders`` of their bucket.

    Leaders have the least labels, so that links point straight at the label that
    their component will get.
    """
    slot = F.pmod(F.xxhash64("words", F.lit(leaders)), F.lit(leaders))
    first = (members.groupBy("band", slot.alias("slot")).agg(F.min(F.struct("label", "words")).alias("first"))
             .select("band", F.col("first.words").alias("leader"), F.col("first.label").alias("leading")))
    pairs = (members.join(first, "band").where(F.col("label") != F.col("leading"))
             .groupBy(F.least("words", "leader").alias("one"), F.greatest("words", "leader").alias("two"))
             .agg(F.min(F.least("label", "leading")).alias("src"), F.min(F.greatest("label", "leading")).alias("dst")))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = zip(_shingle_arrays(batch.column(2)), _shingle_arrays(batch.column(3)))
            close = [similarities([a, b], np.array([0]), np.array([1]))[0, 0] >= threshold for a, b in sides]
            yield batch.select([0, 1]).filter(pa.array(close, pa.bool_()))

    return (pairs.join(texts.select(F.col("words").alias("one"), F.col("shingles").alias("ours")), "one")
            .join(texts.select(F.col("words").alias("two"), F.col("shingles").alias("theirs")), "two")
            .select("src", "dst", "ours", "theirs").mapInArrow(similar, "src long, dst long"))


def _in_blocks(members: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """(src, dst) labels that similar texts of a bucket join.

    A bucket is dealt into blocks of bounded size, and each two blocks meet in one
    group.  Texts of its largest component have blocks of their own, which needn't
    meet each other.
    """
    blocks = lambda n, size: F.ceil(F.greatest(n / BLOCK_TEXTS, size / BLOCK_BYTES)).cast("int")
    buckets = (members.groupBy("band", "label").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("size"))
               .groupBy("band").agg(F.max(F.struct("n", "label", "size")).alias("main"),
                                    F.sum("n").alias("n"), F.sum("size").alias("size"))
               .select("band", F.col("main.label").alias("main"),
                       blocks(F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size")).alias("others"),
                       blocks(F.col("main.n"), F.col("main.size")).alias("mains")))
    is_main, number = F.col("label") == F.col("main"), F.xxhash64("words")
    dealt = (members.join(buckets, "band")
             .withColumn("block", F.when(is_main, F.col("others") + F.pmod(number, "mains"))
                         .otherwise(F.pmod(number, "others")).cast("int"))
             .withColumn("other", F.explode(F.sequence(
                 F.lit(0), F.when(is_main, F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1)))
             .select("band", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"),
                     "block", "label", "words"))

    def join(group: pa.Table) -> pa.Table:
        label, block = group["label"].to_numpy(), group["block"].to_numpy()
        left, right = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
        least = np.arange(len(label))
        if (label != label[0]).any():
            near = similarities(_shingle_arrays(group["shingles"]), left, right) >= threshold
            least = _least_linked(near, left, right)
        moved = label != label[least]
        return pa.table({"src": label[least][moved], "dst": label[moved]})

    return (dealt.join(texts, "words").groupBy("band", "one", "two")
            .applyInArrow(join, "src long, dst long").distinct())


def _least_linked(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each text the least one that it is linked to, directly or through others."""
    texts = max(left.max(), right.max()) + 1
    least = np.arange(texts)
    while True:
        before = least.copy()
        least[right] = np.minimum(least[right], np.where(near, least[left][:, None], texts).min(axis=0))
        least[left] = np.minimum(least[left], np.where(near, least[right], texts).min(axis=1))
        if (least == before).all():
            return least


def _shingle_arrays(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), "<u4") for x in column]


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class; of repeated rows, one.

    Null texts and texts without words stay.  All columns come back as they were,
    whatever their names.
    """
    kept = duplicate_classes(docs).where("is_kept").select("key")
    rows = docs.select(document_key(F.col("doc_id"), F.col("text")).alias("key"), whole_row(docs))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def duplicate_classes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return duplicate_classes(read_table(spark, base_dir, "documents")).drop("key")
