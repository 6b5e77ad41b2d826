"""Churn propensity: probability that an active customer places no completed
order within a horizon after a cut-off date.

Features use only orders dated on or before ``as_of``; the label looks at the
``horizon_days`` after it.  A fixed 30 % of customers, chosen by a seeded hash
of the id before training, is held out and never used to fit; the model is
Spark ML logistic regression on standardised features, trained and scored
on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.operators.approx import in_sample

FEATURES = ["recency_days", "tenure_days", "frequency", "orders", "log_monetary",
            "avg_order_value", "orders_last_90d", "orders_last_180d"]


def churn_features(clean_fact: DataFrame, as_of: str, horizon_days: int) -> DataFrame:
    """Per active customer: features as of ``as_of`` and the churn label."""
    done = clean_fact.where((F.col("order_status") == "completed")
                            & F.col("customer_id").isNotNull()
                            & F.col("order_date").isNotNull())
    cut = F.lit(as_of).cast("date")
    past = done.where(F.col("order_date") <= cut)
    future = done.where((F.col("order_date") > cut)
                        & (F.col("order_date") <= F.date_add(cut, horizon_days)))
    amount = F.coalesce("total_order_amount", F.lit(0.0))
    feats = past.groupBy("customer_id").agg(
        F.datediff(cut, F.max("order_date")).alias("recency_days"),
        F.datediff(cut, F.min("order_date")).alias("tenure_days"),
        F.count_distinct("order_date").alias("frequency"),
        F.count(F.lit(1)).alias("orders"),
        F.log1p(F.greatest(F.sum(amount), F.lit(0.0))).alias("log_monetary"),
        F.avg(amount).alias("avg_order_value"),
        F.count_if(F.col("order_date") > F.date_sub(cut, 90)).alias("orders_last_90d"),
        F.count_if(F.col("order_date") > F.date_sub(cut, 180)).alias("orders_last_180d"))
    returning = future.select("customer_id").distinct().withColumn("returned", F.lit(1))
    labelled = feats.join(returning, "customer_id", "left")
    return labelled.withColumn("label", F.when(F.col("returned").isNull(), 1.0).otherwise(0.0)) \
        .drop("returned")


def churn_propensity(clean_fact: DataFrame, as_of: str = "2025-06-30",
                     horizon_days: int = 180, holdout_fraction: float = 0.3,
                     seed: int = 7) -> DataFrame:
    """(customer_id, churn_probability, holdout) per active customer."""
    data = churn_features(clean_fact, as_of, horizon_days) \
        .withColumn("holdout", in_sample("customer_id", holdout_fraction, seed))
    data = data.select("customer_id", "label", "holdout",
                       *[F.col(c).cast("double").alias(c) for c in FEATURES])
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]).fit(data.where(~F.col("holdout")))
    _, scaler, regression = model.stages
    # The fitted numbers become a column expression: the plan holds no model object.
    score = F.lit(float(regression.intercept))
    for name, weight, mean, std in zip(FEATURES, regression.coefficients, scaler.mean, scaler.std):
        if std:
            score = score + float(weight) * (F.col(name) - float(mean)) / float(std)
    return data.select("customer_id", (1 / (1 + F.exp(-score))).alias("churn_probability"), "holdout")


def holdout_auc(scored: DataFrame, clean_fact: DataFrame, as_of: str = "2025-06-30",
                horizon_days: int = 180) -> float:
    """Area under the ROC curve of the hold-out customers' scores."""
    labels = churn_features(clean_fact, as_of, horizon_days).select("customer_id", "label")
    test = scored.where("holdout").join(labels, "customer_id") \
        .withColumn("rawPrediction", F.col("churn_probability"))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                         metricName="areaUnderROC").evaluate(test)
