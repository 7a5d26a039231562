"""From raw documents to training shards.

Each stage takes the documents that the previous one kept:

1. drop texts in no known language,
2. keep one document of each group of near-duplicates,
3. drop documents that contain benchmark items,
4. take every source as often as the mixture asks for,
5. assign shards of nearly equal size.

``run(spark, folder)`` applies them to ``documents`` in a folder of Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.decontamination import without_benchmark
from tillroll.llm.language_id import in_known_language
from tillroll.llm.mixture import take_mixture
from tillroll.llm.near_duplicates import without_near_duplicates
from tillroll.llm.queries import SHARDS, read_table, source_weight
from tillroll.llm.shards import with_shards
from tillroll.llm.shared import written


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return in_known_language(spark, docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_near_duplicates(spark, docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_benchmark(spark, docs, read_table(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return take_mixture(spark, docs, source_weight)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return with_shards(docs, SHARDS)


STAGES = [
    ("language identification", known_languages),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", clean_of_benchmarks),
    ("source mixing", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that all stages keep, with their shard."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
