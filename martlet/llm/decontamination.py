"""Finding benchmark passages in documents by spaced-seed hashing.

A mask over ``SPAN`` consecutive words hashes some of them and ignores the
rest, so a substituted word at an ignored place doesn't hide a match.  Every
position of every benchmark item and of every document is hashed under each mask.
Equal hashes align a document with an item, and the words around the hit are then
compared one by one.

Everything is built-in column functions.  The benchmark's hashes are broadcast
in blocks of bounded size; a larger benchmark takes more passes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.columns import BETWEEN_PLAIN_WORDS, document_key, once, whole_row
from martlet.session import checkpoint_root
from martlet.sources.tables import read_table

#: 1: the word counts, 0: it is ignored.
MASKS = ("11101101", "10110111")
SPAN = len(MASKS[0])


def _words(text: Column) -> Column:
    # A lambda ends the generated code here; without it, the code would defer the
    # split into the loop over places and repeat it for each.
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_PLAIN_WORDS),
                    lambda word: word != "")


def _with_seeds(rows: DataFrame, words: str) -> DataFrame:
    """One row for each mask at every place ``at`` of a word array, with its ``seed``."""
    last = F.size(words) - SPAN
    places = F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0))))

    def seed(mask: str) -> Column:
        return F.xxhash64(F.lit(int(mask, 2)), *(F.col(words)[F.col("at") + j]
                                                 for j, bit in enumerate(mask) if bit == "1"))

    return (rows.select("*", F.explode(places).alias("at"))
            .select("*", F.explode(F.array(*map(seed, MASKS))).alias("seed")))


def find_leaks(docs: DataFrame, benchmark: DataFrame, *, window: int = 20, min_share: float = 0.8,
               max_broadcast_seeds: int = 2_000_000) -> DataFrame:
    """Documents that hold a passage of a benchmark item, exact or with words replaced.

    A hit counts if, of the ``window`` item words around it (fewer for a shorter
    item), a share of ``min_share`` stands at the same places in the document.
    Returns ``key, doc_id, item_ids, matched_words``, one row per contaminated
    document (``key`` is ``document_key``; exact repeats of a row share one).
    Null texts and items of fewer than ``SPAN`` words match nothing.  Other columns
    aren't read.
    """
    checkpoint_root(docs.sparkSession)
    seeds = (_with_seeds(benchmark.select("item_id", _words(F.col("text")).alias("item")), "item")
             .withColumnRenamed("at", "item_at").checkpoint())
    blocks = max(1, math.ceil(seeds.count() / max_broadcast_seeds))
    seeded = _with_seeds(docs.select(
        "doc_id", document_key(F.col("doc_id"), F.col("text")).alias("key"),
        _words(F.col("text")).alias("words")), "words")
    found = None
    for block in range(blocks):
        part = seeds.where(F.pmod(F.col("seed"), F.lit(blocks)) == block)
        hits = seeded.join(F.broadcast(part), "seed").select(
            "doc_id", "key", "item_id", once(_around(window)).alias("pair"))
        found = hits if found is None else found.unionByName(hits)
    compared = found.select("doc_id", "key", "item_id", F.size("pair.theirs").alias("n"), F.aggregate(
        F.zip_with("pair.ours", "pair.theirs", lambda a, b: F.coalesce(a == b, F.lit(False)).cast("int")),
        F.lit(0), lambda a, b: a + b).alias("equal"))
    return (compared.where(F.col("equal") >= min_share * F.col("n"))
            .groupBy("key").agg(F.first("doc_id").alias("doc_id"),
                                F.sort_array(F.collect_set("item_id")).alias("item_ids"),
                                F.max("equal").alias("matched_words")))


def _around(window: int) -> Column:
    """The item's words around a hit, and the document's at the same places.

    Places before or after the document's ends stay empty, so they count as
    different.
    """
    length = F.least(F.lit(window), F.size("item"))
    begin = F.greatest(F.lit(0), F.least(F.col("item_at") - (window - SPAN) // 2, F.size("item") - length))
    shift = F.col("at") - F.col("item_at") + begin
    missing = F.greatest(F.lit(0), -shift)
    ours = F.concat(F.array_repeat(F.lit(None).cast("string"), missing),
                    F.slice("words", F.greatest(shift, F.lit(0)) + 1, length - missing))
    return F.struct(ours.alias("ours"), F.slice("item", begin + 1, length).alias("theirs"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated ones.

    Null and empty texts stay.  All columns come back as they were, whatever their names.
    """
    rows = docs.select(document_key(F.col("doc_id"), F.col("text")).alias("key"), whole_row(docs))
    return rows.join(find_leaks(docs, benchmark), "key", "left_anti").select("row.*")


def benchmark_leaks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the items found."""
    return find_leaks(read_table(spark, base_dir, "documents"),
                      read_table(spark, base_dir, "benchmark")).drop("key")
