"""The operators of this package applied to a folder of Parquet tables.

Every function takes the session and the folder, reads whole tables and
returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.byte_pairs import decode_texts, encode_texts
from tillroll.llm.decontamination import benchmark_matches
from tillroll.llm.exact_dedup import exact_duplicates
from tillroll.llm.language_id import identify_languages
from tillroll.llm.mixture import mix_sources
from tillroll.llm.near_duplicates import near_duplicates
from tillroll.llm.phrases import collocations
from tillroll.llm.secrets import find_secrets
from tillroll.llm.shards import shard_slots
from tillroll.llm.token_counts import token_counts
from tillroll.llm.toxicity import toxicity_scores

SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def source_weight(position: int) -> float:
    """Weights of the sources in code-point order: 5, 2, 1, repeating."""
    return SOURCE_WEIGHTS[position % len(SOURCE_WEIGHTS)]


def exact_duplicates_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return exact_duplicates(spark, read_table(spark, sf_dir, "documents"))


def secrets_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keys, passwords and tokens in every document."""
    return find_secrets(read_table(spark, sf_dir, "documents"))


def shards_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document in 40 shards of nearly equal bytes."""
    placed = shard_slots(spark, read_table(spark, sf_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def mixture_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often a mixture of one and a half corpora takes every document."""
    return mix_sources(spark, read_table(spark, sf_dir, "documents"), source_weight)


def token_counts_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, with the tokenizer in the folder TOKENIZER_DIR."""
    return token_counts(spark, read_table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def languages_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(spark, read_table(spark, sf_dir, "documents"))


def toxicity_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Chance that a document is toxic, learned from the labels."""
    return toxicity_scores(spark, read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def near_duplicates_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 90 percent alike."""
    return near_duplicates(spark, read_table(spark, sf_dir, "documents"), words=3, percent=90)


def benchmark_matches_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that appear in documents."""
    return benchmark_matches(spark, read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def token_ids_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to.

    The ranks come from the folder TOKENIZER_DIR.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    encoded = encode_texts(spark, read_table(spark, sf_dir, "documents"), ranks)
    decoded = decode_texts(spark, encoded.withColumn("ids_sha256", F.sha2("ids", 256)), ranks)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def collocations_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(spark, read_table(spark, sf_dir, "documents"))
