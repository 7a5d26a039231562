"""Exact deduplication that stays even when one text makes up much of the corpus.

Texts are equal when they are identical after each run of ASCII white space is
replaced by one space. Equal texts are combined in three stages, each of which
groups by the digest *and* the whole content, so a digest collision never
merges different texts:

1. within a task, equal texts become one group that lists its rows;
2. groups are merged per digest and salt, so a text found in every task is
   spread over ``SALTS`` reducers;
3. the at most ``SALTS`` winners of a text are combined.

The content travels compressed. Compression is lossless and the same on every
executor, so comparing compressed bytes compares texts.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.shared import written

SALTS = 16

# A task keeps groups open until they hold this many rows or compressed bytes.
OPEN_ROWS = 20_000
OPEN_BYTES = 32 << 20

GROUPS = "group_id long, digest binary, content binary, members array<long>"


def normalise(text: bytes) -> bytes:
    """Replace each run of ASCII white space by one space."""
    words = text.split()
    if not words:
        return b" " if text else b""
    lead = b" " if text[:1].isspace() else b""
    trail = b" " if text[-1:].isspace() else b""
    return lead + b" ".join(words) + trail


def sha256(text: bytes) -> bytes:
    return hashlib.sha256(text).digest()


def _null_last(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0


def group_locally(digest: Callable[[bytes], bytes]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A map over (doc_id, text) batches that makes one group of each task's equal texts."""

    def flush(open_groups: dict, first: int) -> pa.RecordBatch:
        rows = [
            (first + i, key, content, sorted(members, key=_null_last))
            for i, ((key, content), members) in enumerate(open_groups.items())
        ]
        kinds = (pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()))
        names = ("group_id", "digest", "content", "members")
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 40
        open_groups: dict[tuple[bytes, bytes], list] = {}
        rows = held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                plain = normalise(text.as_py() or b"")
                key = digest(plain), zlib.compress(plain, 1)
                members = open_groups.get(key)
                if members is None:
                    open_groups[key] = [doc_id]
                    held += len(key[1])
                else:
                    members.append(doc_id)
                rows += 1
                if rows >= OPEN_ROWS or held >= OPEN_BYTES:
                    yield flush(open_groups, next_id)
                    next_id += len(open_groups)
                    open_groups, rows, held = {}, 0, 0
        if open_groups:
            yield flush(open_groups, next_id)

    return run


def exact_duplicates(
    spark: SparkSession, docs: DataFrame, digest: Callable[[bytes], bytes] = sha256
) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): which copy of its text stays.

    Returns doc_id, keep_id (smallest doc_id with an equal text), group_size,
    kept and text_sha256 (lowercase hex of the normalised text).

    A null text counts as empty. A null doc_id sorts after every other one. Of
    rows that repeat a doc_id and its text, exactly one is kept. Other columns
    of ``docs`` are ignored, and an empty table gives an empty result.
    ``digest`` may be any function of the text; a weak one costs time only.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    groups = written(spark, rows.mapInArrow(group_locally(digest), GROUPS), "text-groups")

    first = F.col("members")[0]
    salted = (
        groups.withColumn("salt", F.pmod(F.xxhash64("group_id"), F.lit(SALTS)))
        .groupBy("digest", "content", "salt")
        .agg(
            F.min(F.struct(first.isNull().alias("unknown"), first.alias("keep_id"), "group_id")).alias("winner"),
            F.sum(F.size("members")).alias("copies"),
            F.collect_list("group_id").alias("group_ids"),
        )
    )
    same_text = Window.partitionBy("digest", "content")
    decided = salted.select(
        F.min("winner").over(same_text).alias("winner"),
        F.sum("copies").over(same_text).alias("group_size"),
        "group_ids",
    ).select("winner", "group_size", F.explode("group_ids").alias("group_id"))

    return (
        groups.select("group_id", "digest", "members")
        .join(decided, "group_id")
        .select("group_id", "digest", "winner", "group_size", F.posexplode("members").alias("place", "doc_id"))
        .select(
            "doc_id",
            F.col("winner.keep_id").alias("keep_id"),
            "group_size",
            ((F.col("place") == 0) & (F.col("group_id") == F.col("winner.group_id"))).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )
