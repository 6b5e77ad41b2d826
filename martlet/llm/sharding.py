"""Placing documents on shards by a hierarchical weighted hash tree.

Storage is a tree of regions, racks and shards, each shard with a weight.  A
document descends from the root: at every level each child draws an exponential
variate from the document's key and the child's own path, divided by the
child's weight, and the smallest draw wins.  A child is so chosen in proportion
to its weight, and a draw depends on nothing but the key, the path and the
weight: when weights change, only documents that enter or leave the changed
subtree move.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.session import checkpoint_root
from martlet.sources.tables import read_table

#: region -> rack -> shard -> weight
Tree = dict[int, dict[int, dict[int, float]]]


def even_tree(regions: int, racks: int, shards: int) -> Tree:
    """Equal weights: ``regions`` x ``racks`` x ``shards``, shards numbered from 0."""
    ids = iter(range(regions * racks * shards))
    return {g: {r: {next(ids): 1.0 for _ in range(shards)} for r in range(racks)}
            for g in range(regions)}


def with_new_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """``tree`` and one more shard, in a region of its own.

    No weight in an existing subtree changes, so documents move only to the new
    shard.  (A shard added to an existing rack raises that rack's and region's
    weight; the documents it attracts then spread over that region.)
    """
    shards = [s for racks in tree.values() for rack in racks.values() for s in rack]
    return tree | {max(tree) + 1: {0: {max(shards) + 1: weight}}}


def place(key: Column, tree: Tree) -> Column:
    """The shard of each ``key``, as an int."""
    regions = sorted(tree)
    racks = {g: sorted(tree[g]) for g in regions}
    weigh = {g: {r: sum(tree[g][r].values()) for r in racks[g]} for g in regions}

    def children(nodes: list[tuple[str, int, float]]) -> Column:
        return F.array(*(F.struct(F.lit(_path_hash(path)).alias("path"), F.lit(i).alias("id"),
                                  F.lit(float(w)).alias("weight")) for path, i, w in nodes))

    region = _draw(key, children([(f"{g}", i, sum(weigh[g].values()))
                                  for i, g in enumerate(regions)]))
    rack = _draw(key, F.array(*(children([(f"{g}/{r}", i, weigh[g][r])
                                          for i, r in enumerate(racks[g])])
                                for g in regions))[region])
    leaves = F.array(*(F.array(*(children([(f"{g}/{r}/{s}", s, w)
                                           for s, w in sorted(tree[g][r].items())])
                                 for r in racks[g])) for g in regions))
    return _draw(key, leaves[region][rack])


def _path_hash(path: str) -> int:
    return int.from_bytes(hashlib.sha256(path.encode()).digest()[:8], "big", signed=True)


def _draw(key: Column, nodes: Column) -> Column:
    """The id of the node with the smallest exponential draw over its weight."""
    def one(node: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, node["path"]), 11)
        uniform = (bits + F.lit(1)) / F.lit(float(2**53))
        return F.struct((-F.log(uniform) / node["weight"]).alias("draw"), node["id"].alias("id"))

    return F.array_min(F.transform(F.filter(nodes, lambda n: n["weight"] > 0), one))["id"]


def number_rows(rows: DataFrame, group: str, slot: str = "slot") -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps.

    Rows are numbered inside (group, input partition) and moved up by the
    group's rows in earlier partitions, so no task holds a whole group.
    """
    checkpoint_root(rows.sparkSession)
    part = "_input_part"
    fixed = rows.withColumn(part, F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (fixed.groupBy(group, part).agg(F.count(F.lit(1)).alias("_n"))
               .select(group, part, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    within = Window.partitionBy(group, part).orderBy(*(c for c in rows.columns if c != group))
    return (fixed.withColumn("_row", F.row_number().over(within)).join(offsets, [group, part])
            .withColumn(slot, F.col("_before") + F.col("_row") - 1)
            .drop(part, "_row", "_before"))


def shard_documents(docs: DataFrame, tree: Tree, grown: Tree, *, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """The shard and slot of every document under ``tree``, its shard under ``grown``.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``, one row
    per input row.  The id alone decides the shard: rows that repeat an id stay
    together, and rows without an id share one shard.  A null text has no bytes
    (size 1, checksum 0).  Other columns of ``docs`` aren't read.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(F.col(key).alias("doc_id"), (F.octet_length(body) + 1).cast("long").alias("size"),
                       F.crc32(body).alias("text_crc32"), F.lit("key").alias("law"),
                       place(F.col(key), tree).alias("shard"),
                       place(F.col(key), grown).alias("grown_shard"))
    return number_rows(rows, "shard").select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), "grown_shard")


def shard_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents on 16 shards (2 regions x 2 racks x 4), and with a 17th."""
    tree = even_tree(2, 2, 4)
    return shard_documents(read_table(spark, base_dir, "documents"), tree, with_new_shard(tree))
