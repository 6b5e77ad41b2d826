"""Approximate, sampled and model outputs checked against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from martlet.operators import approx, baskets, churn
from martlet.plans.inputs import clean_fact, order_lines_dedup, orders_current


def test_churn_holdout_auc(spark, sf_medium):
    fact = clean_fact(spark, sf_medium)
    scored = churn.churn_propensity(fact)
    share = scored.where("holdout").count() / scored.count()
    assert 0.2 < share < 0.4
    assert churn.holdout_auc(scored, fact) >= 0.70


def test_approx_distinct_within_tolerance(spark, sf_medium):
    cur = orders_current(spark, sf_medium)
    got = approx.approx_daily_distinct_customers(cur)
    exact = (cur.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
             .groupBy("order_date").agg(F.count_distinct("customer_id").alias("exact")))
    bad = got.join(exact, "order_date").where(
        F.abs(F.col("approx_customers") - F.col("exact")) > 0.05 * F.col("exact"))
    assert bad.count() == 0


def test_sampled_revenue_within_four_standard_errors(spark, sf_medium):
    fact = clean_fact(spark, sf_medium)
    est = approx.sampled_monthly_revenue(fact)
    exact = (fact.where((F.col("order_status") == "completed") & F.col("order_date").isNotNull())
             .groupBy(F.trunc("order_date", "month").alias("order_month"))
             .agg(F.sum(F.coalesce("total_order_amount", F.lit(0.0))).alias("rev")))
    rows = est.join(exact, "order_month").collect()
    for r in rows:
        if r.sampled_orders >= 100:
            assert abs(r.estimated_revenue - r.rev) <= 4 * r.standard_error
    assert math.isfinite(sum(r.estimated_revenue for r in rows))


def test_similar_customers_are_exact_and_above_threshold(spark, sf_medium):
    cp = baskets.customer_product_sets(orders_current(spark, sf_medium),
                                       order_lines_dedup(spark, sf_medium))
    pairs = baskets.similar_customers(cp).collect()
    sets = {}
    for r in cp.collect():
        sets.setdefault(r.customer_id, set()).add(r.product_id)
    for p in pairs:
        a, b = sets[p.customer_a], sets[p.customer_b]
        assert p.customer_a < p.customer_b
        assert abs(p.jaccard - len(a & b) / len(a | b)) < 1e-12 and p.jaccard >= 0.5
    ids = sorted(sets)
    brute = {(x, y) for i, x in enumerate(ids) for y in ids[i + 1:]
             if len(sets[x] & sets[y]) / len(sets[x] | sets[y]) >= 0.6}
    found = {(p.customer_a, p.customer_b) for p in pairs}
    assert len(brute & found) >= 0.9 * len(brute)


def test_customers_who_share_a_popular_product_are_no_candidates(spark):
    own = [(c, f"c{c}-{i}") for c in range(60) for i in range(3)]
    twins = [(c + 100, f"c{c}-{i}") for c in range(5) for i in range(3)]
    bought = own + twins + [(c, "popular") for c in {c for c, _ in own + twins}]
    cp = spark.createDataFrame(bought, "customer_id long, product_id string")
    found = {tuple(r) for r in baskets.candidate_pairs(cp, 0.5, bands=40, rows_per_band=1)[1].collect()}
    assert {(c, c + 100) for c in range(5)} <= found and len(found) < 200  # of 2,080 pairs that share a product
    assert {tuple(r) for r in baskets.similar_customers(cp).collect()} == {(c, c + 100, 1.0) for c in range(5)}
