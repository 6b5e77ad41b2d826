"""Basket analysis over completed orders.

A basket is the set of distinct products of one completed current order's
distinct lines.  Pair counts prune products below the support threshold
before pairing (a pair can only be frequent if both products are), so the
pairs built inside each basket involve frequent products only.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def baskets(orders_cur: DataFrame, lines_dedup: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) of completed current orders."""
    done = orders_cur.where(F.col("status_clean") == "completed").select("order_id")
    return lines_dedup.select("order_id", "product_id").join(done, "order_id").distinct()


def product_order_counts(items: DataFrame) -> DataFrame:
    return items.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))


def pair_counts(items: DataFrame, min_together: int) -> DataFrame:
    """(product_a < product_b, together) for pairs in >= ``min_together`` baskets."""
    counts = product_order_counts(items)
    frequent = counts.where(F.col("orders") >= min_together).select("product_id")
    kept = items.join(frequent, "product_id")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    return (pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("together"))
            .where(F.col("together") >= min_together))


def product_pair_cooccurrence(items: DataFrame, min_orders: int = 3) -> DataFrame:
    counts = product_order_counts(items)
    pairs = pair_counts(items, min_orders)
    ca = counts.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a"))
    cb = counts.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b"))
    out = pairs.join(ca, "product_a").join(cb, "product_b")
    return out.select(
        "product_a", "product_b", F.col("together").alias("orders_together"), "orders_a",
        "orders_b",
        (F.col("together") / (F.col("orders_a") + F.col("orders_b") - F.col("together")))
        .alias("jaccard"))


def association_rules(items: DataFrame, min_together: int = 3,
                      min_confidence: float = 0.05) -> DataFrame:
    """Single-product rules antecedent -> consequent with support, confidence, lift."""
    n = items.select("order_id").distinct().agg(F.count(F.lit(1)).alias("n")) \
        .select("n").scalar()
    counts = product_order_counts(items)
    pairs = pair_counts(items, min_together)
    both = pairs.select(F.col("product_a").alias("antecedent"),
                        F.col("product_b").alias("consequent"), "together") \
        .unionByName(pairs.select(F.col("product_b").alias("antecedent"),
                                  F.col("product_a").alias("consequent"), "together"))
    ant = counts.select(F.col("product_id").alias("antecedent"), F.col("orders").alias("n_a"))
    con = counts.select(F.col("product_id").alias("consequent"), F.col("orders").alias("n_c"))
    rules = both.join(ant, "antecedent").join(con, "consequent")
    confidence = F.col("together") / F.col("n_a")
    out = rules.select(
        "antecedent", "consequent", "together", (F.col("together") / n).alias("support"),
        confidence.alias("confidence"), (confidence / (F.col("n_c") / n)).alias("lift"))
    return out.where(F.col("confidence") >= min_confidence)


def frequent_itemsets(items: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Every product set in at least ceil(min_support x N) baskets (FP-Growth)."""
    per_order = items.groupBy("order_id").agg(F.collect_set("product_id").alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(per_order)
    sets = model.freqItemsets
    n = per_order.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    return sets.select(F.array_sort("items").alias("items"), F.size("items").alias("size"),
                       F.col("freq").alias("baskets"), (F.col("freq") / n).alias("support"))


def customer_product_sets(orders_cur: DataFrame, lines_dedup: DataFrame,
                          min_products: int = 3) -> DataFrame:
    """Distinct (customer_id, product_id) of completed lines, for customers
    with at least ``min_products`` products."""
    done = orders_cur.where((F.col("status_clean") == "completed")
                            & F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    cp = lines_dedup.select("order_id", "product_id").join(done, "order_id") \
        .select("customer_id", "product_id").distinct()
    sizes = cp.groupBy("customer_id").agg(F.count(F.lit(1)).alias("k")) \
        .where(F.col("k") >= min_products).select("customer_id")
    return cp.join(sizes, "customer_id")


def candidate_pairs(cp: DataFrame, min_jaccard: float, bands: int, rows_per_band: int) -> tuple[DataFrame, DataFrame]:
    """Each customer's set ``s`` of products, and the pairs of customers that may be similar.

    Pairs that meet in a band by chance grow with the square of the customers.  So each
    customer carries its set's size and a 64-bit map of its products: two sets differ
    in at least as many products as their sizes or maps do, and pairs that differ in
    too many are left out while joining, before any are held, shuffled or given sets.
    """
    one = F.lit(1).cast("long")
    bit = F.call_function("shiftleft", one, F.pmod(F.xxhash64("product_id"), F.lit(64)).cast("int"))
    sets = cp.where(F.col("product_id").isNotNull()).groupBy("customer_id").agg(
        F.collect_set("product_id").alias("s"), F.bit_or(bit).alias("bits"))

    def signature(band: Column) -> Column:
        """The least hash of the set under each of the band's seeds."""
        seeds = F.sequence(band * rows_per_band, band * rows_per_band + (rows_per_band - 1))
        return F.xxhash64(band, F.transform(
            seeds, lambda seed: F.array_min(F.transform("s", lambda product: F.xxhash64(product, seed)))))

    band = sets.select("customer_id", F.size("s").alias("size"), "bits", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)), signature)).alias("sig"))
    a = band.select(F.col("customer_id").alias("customer_a"), F.col("size").alias("size_a"),
                    F.col("bits").alias("bits_a"), "sig")
    b = band.select(F.col("customer_id").alias("customer_b"), F.col("size").alias("size_b"),
                    F.col("bits").alias("bits_b"), "sig")
    differ = F.greatest(F.abs(F.col("size_a") - F.col("size_b")),
                        F.bit_count(F.col("bits_a").bitwiseXOR(F.col("bits_b"))))
    # Sets that differ in d of m products in all, each set's counted, have a Jaccard of (m - d) / (m + d).
    may_pass = (1 + min_jaccard) * differ <= (1 - min_jaccard) * (F.col("size_a") + F.col("size_b")) + 1e-6
    cand = a.join(b, "sig").where((F.col("customer_a") < F.col("customer_b")) & may_pass) \
        .select("customer_a", "customer_b").distinct()
    return sets, cand


def similar_customers(cp: DataFrame, min_jaccard: float = 0.5, bands: int = 40,
                      rows_per_band: int = 5) -> DataFrame:
    """Customer pairs with Jaccard >= ``min_jaccard`` via banded MinHash.

    Each customer's set gets ``bands x rows_per_band`` min-hashes (one per
    seed); customers agreeing on every min-hash of some band become candidate
    pairs, and each candidate's Jaccard is then computed exactly.  A pair with
    Jaccard j is a candidate with probability 1 - (1 - j^r)^b (about 0.96 at
    j = 0.6 and 0.0004 at j = 0.1 with the defaults).
    """
    sets, cand = candidate_pairs(cp, min_jaccard, bands, rows_per_band)
    sa = sets.select(F.col("customer_id").alias("customer_a"), F.col("s").alias("sa"))
    sb = sets.select(F.col("customer_id").alias("customer_b"), F.col("s").alias("sb"))
    scored = cand.join(sa, "customer_a").join(sb, "customer_b").select(
        "customer_a", "customer_b",
        (F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb")))
        .alias("jaccard"))
    return scored.where(F.col("jaccard") >= min_jaccard)
