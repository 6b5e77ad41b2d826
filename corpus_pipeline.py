"""From crawled documents to packed training sequences, one stored stage after another.

    spark-submit corpus_pipeline.py BASE_DIR

Every stage takes ``(spark, docs, base_dir)``; ``run`` writes each result as
Parquet into the run's own folder and reads it again for the next stage, so a
lost executor costs no earlier stage.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm import decontamination, language_id, near_duplicates, packing, quality_rules
from martlet.llm.columns import whole_row
from martlet.session import build_session, run_folder
from martlet.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents of no known language: null texts and those without letters.

    As in every stage but the last, all columns come back as they were, whatever
    their names.
    """
    found = language_id.identify(docs.select(whole_row(docs), "text"), language_id.fit(docs))
    return found.where(F.col("language.lang_pred") != language_id.UNKNOWN).select("row.*")


def good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that a rule learned from the quality labels rejects.

    Null and empty texts are judged as texts without words.
    """
    return quality_rules.keep_good(docs, quality_rules.fit(docs, read_table(spark, base_dir, "labels")))


def without_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies; texts without words all stay."""
    return near_duplicates.keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage; null and empty texts stay."""
    return decontamination.drop_leaks(docs, read_table(spark, base_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack what is left into training sequences; a null or empty text is its end mark."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", without_duplicates),
    ("benchmark", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The packed sequences of all documents below ``base_dir``."""
    folder = run_folder(spark, "corpus", "pipeline")
    docs = read_table(spark, base_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(build_session("corpus"), sys.argv[1]).groupBy().agg(
        F.count_distinct("sequence_id").alias("sequences"), F.sum("length").alias("tokens")).show()
