"""Prepare the ``documents`` table as training data: filter, deduplicate, decontaminate and encode.

Each stage takes (spark, docs, source folder) and returns a DataFrame that is
written as Parquet and read again as the next stage's documents. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import decontamination, line_dedup, quality_rules, segmentation, simhash
from marketlens.sources.store import new_run_dir, stage


def quality(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop texts that are too short, repeat themselves or consist of markup."""
    return quality_rules.keep_good_texts(docs)


def repeated_lines(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Cut passages that an earlier document holds, and bring ``n_chars`` up to date."""
    cut = line_dedup.drop_repeated_lines(docs)
    changed = F.when(F.col("lines_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", changed).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each_group(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that hold items of the ``benchmark`` table."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{source}/benchmark.parquet"))


def encoding(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Encode the texts that are left into piece ids."""
    return segmentation.segmented(docs).drop("text")


STAGES = [
    ("quality rules", quality),
    ("line dedup", repeated_lines),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_leaks),
    ("encoding", encoding),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    folder = new_run_dir(spark, "corpus_pipeline")
    for _, step in STAGES[:-1]:
        docs = stage(spark, step(spark, docs, source), folder)
    return STAGES[-1][1](spark, docs, source)
