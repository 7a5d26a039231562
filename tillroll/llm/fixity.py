"""Fixity audit of web-archive replicas with Merkle trees.

Every replica gets a tree of digests per archive file: of its records, of the
records in ranges of 64 KiB, and of ever wider ranges up to the whole file. Two
replicas are compared from the roots down. Equal digests settle a whole range,
so only branches that differ are followed, to the damaged records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.shared import Scratch, written

# The lowest ranges are 2**RANGE_BITS bytes long, and each wider range has
# 2**BRANCH_BITS of them. The highest level spans files of up to 2**40 bytes in
# one node; larger files have several roots.
RANGE_BITS = 16
BRANCH_BITS = 6
LEVELS = 5


def node_of(offset: Column, level: int) -> Column:
    """The range that holds an offset; level 0 is the record itself."""
    return F.shiftright(offset, RANGE_BITS + BRANCH_BITS * (level - 1)) if level else offset


def merkle_tree(scratch: Scratch, records: DataFrame) -> DataFrame:
    """Digests of all levels (archive, level, node, digest) for ``records`` (archive, offset, record).

    A node has at most 2**RANGE_BITS records or 2**BRANCH_BITS ranges below it.
    """
    leaves = records.select(
        F.coalesce(F.col("archive").cast("string"), F.lit("")).alias("archive"),
        F.lit(0).alias("level"),
        F.col("offset").cast("long").alias("node"),
        F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit(b"")), 256).alias("digest"),
    )
    levels = [scratch.written(leaves)]
    for level in range(1, LEVELS + 1):
        below = levels[-1]
        parent = F.shiftright("node", BRANCH_BITS if level > 1 else RANGE_BITS)
        children = F.array_sort(F.collect_list(F.concat_ws(":", F.lpad(F.col("node").cast("string"), 20, "0"), "digest")))
        nodes = below.groupBy("archive", parent.alias("node")).agg(F.sha2(F.array_join(children, ","), 256).alias("digest"))
        levels.append(nodes.select("archive", F.lit(level).alias("level"), "node", "digest"))
        if level == 1:
            levels[-1] = scratch.written(levels[-1])
    return scratch.written(reduce(DataFrame.union, levels))


def differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """Nodes whose digests differ or that only one side has."""
    pairs = left.select("archive", "node", F.col("digest").alias("expected")).join(
        right.select("archive", "node", F.col("digest").alias("found")), ["archive", "node"], "full"
    )
    return pairs.where(~F.col("expected").eqNullSafe(F.col("found")))


def audit_replicas(spark: SparkSession, original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records of ``replica`` that are not as in ``original``, both (archive, offset, record).

    Returns archive, offset, damage (``changed``, ``missing`` or ``added``) and the
    SHA-256 digests expected and found.

    A null record counts as empty and a null archive as one with an empty name;
    rows without an offset are no records and are left out. When an offset is
    repeated in an archive, the records there are compared by all their digests
    together. Other columns are ignored, and two empty tables differ in nothing.
    """

    def records(side: DataFrame) -> DataFrame:
        return side.select("archive", "offset", "record").where("offset is not null")

    with Scratch(spark, "fixity") as scratch:
        trees = [merkle_tree(scratch, records(side)) for side in (original, replica)]
        suspects = None
        for level in range(LEVELS, -1, -1):
            sides = [tree.where(F.col("level") == level).select("archive", "node", "digest") for tree in trees]
            if suspects is not None:
                parent = F.shiftright("node", BRANCH_BITS if level else RANGE_BITS)
                sides = [
                    side.withColumn("parent", parent).join(suspects, ["archive", "parent"], "left_semi").drop("parent") for side in sides
                ]
            if level == 0:
                sides = [
                    side.groupBy("archive", "node").agg(F.array_join(F.array_sort(F.collect_list("digest")), ",").alias("digest"))
                    for side in sides
                ]
            found = scratch.written(differing(*sides))
            suspects = found.select("archive", F.col("node").alias("parent"))
        damage = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "added").otherwise("changed")
        return written(
            spark, found.select("archive", F.col("node").alias("offset"), damage.alias("damage"), "expected", "found"), "fixity-damage"
        )
