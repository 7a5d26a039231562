"""Shards of nearly equal size that keep equal texts together.

The corpus is laid out in the order of a hash of the text and divided into
``CELLS`` ordered cells.  Equal texts share a cell, so cells are the atomic
groups.  The smallest shard capacity that works is found by binary search over
the cell sizes, checking each capacity greedily, and the cuts go there.

The driver sees one number per cell, whatever the size of the corpus.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.shared import written

CELL_BITS = 16
CELLS = 1 << CELL_BITS

# Slots are numbered lot by lot; a lot holds about 1/LOTS of a shard's rows.
LOTS = 1024

# Bytes that each document takes besides its text.
ROW_OVERHEAD = 16


class Cuts(NamedTuple):
    """Where shards begin: shard ``i`` holds cells ``starts[i]`` up to ``starts[i + 1]``."""

    starts: list[int]
    capacity: int


def cuts_needed(totals: np.ndarray, capacity: int, limit: int) -> int:
    """Shards that a greedy filling up to ``capacity`` takes (at most ``limit + 1``)."""
    place = used = 0
    while place < len(totals) - 1 and used <= limit:
        place = int(np.searchsorted(totals, totals[place] + capacity, side="right")) - 1
        used += 1
    return used


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity at which ``shards`` contiguous shards hold all ``sizes``."""
    totals = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
    low, high = int(max(sizes.max(initial=0), -(-int(totals[-1]) // shards))), int(totals[-1])
    while low < high:
        middle = (low + high) // 2
        if cuts_needed(totals, middle, shards) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def cut_evenly(sizes: np.ndarray, shards: int) -> Cuts:
    """Cut ``sizes`` into contiguous shards within the smallest capacity.

    A purely greedy cut leaves the last shards short.  Each cut therefore goes
    next to an equal share of what is left, as long as this shard stays within
    the capacity and the rest still fits into the remaining shards.
    """
    capacity = smallest_capacity(sizes, shards)
    totals = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
    count = len(sizes)
    reach = np.searchsorted(totals, totals + capacity, side="right") - 1
    needed = np.zeros(count + 1, dtype=np.int64)
    for place in range(count - 1, -1, -1):
        needed[place] = 1 + needed[reach[place]] if reach[place] > place else 0
    starts, place = [0], 0
    for left in range(shards - 1, 0, -1):
        aim = totals[place] + (totals[-1] - totals[place]) / (left + 1)
        stop = int(np.searchsorted(totals, aim))
        if stop > place and aim - totals[stop - 1] < totals[min(stop, count)] - aim:
            stop -= 1
        earliest = int(np.searchsorted(-needed, -left))
        place = max(place, min(max(stop, earliest), int(reach[place])))
        starts.append(place)
    return Cuts(starts, capacity)


def text_bytes(text: Column) -> Column:
    """Size of a document: its UTF-8 bytes (a null text has none) and the overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_OVERHEAD


def text_cell(text: Column) -> Column:
    """The ordered cell of a text; a null text counts as empty."""
    return F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 64 - CELL_BITS).cast("int")


def plan_cuts(cells: DataFrame, shards: int) -> Cuts:
    """Cut the cells of a table of (``cell``, ``size``) rows into ``shards``."""
    sizes = np.zeros(CELLS, dtype=np.int64)
    for cell, size in cells.groupBy("cell").agg(F.sum("size")).toLocalIterator():
        sizes[cell] = size
    return cut_evenly(sizes, shards)


def shard_of(cell: Column, cuts: Cuts) -> Column:
    """The shard of a cell: how many later shards begin at or before it."""
    starts = F.array(*[F.lit(start) for start in cuts.starts[1:]]) if cuts.starts[1:] else F.array().cast("array<int>")
    return F.size(F.filter(starts, lambda start: start <= cell))


def with_shards(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` with the column ``shard``, replacing one of that name."""
    cuts = plan_cuts(docs.select(text_cell(F.col("text")).alias("cell"), text_bytes(F.col("text")).alias("size")), shards)
    return docs.withColumn("shard", shard_of(text_cell(F.col("text")), cuts))


def shard_slots(spark: SparkSession, docs: DataFrame, shards: int) -> DataFrame:
    """Shard and place in the shard of every row of ``docs`` (``doc_id``, ``text``).

    Returns doc_id, size, text_crc32 (unsigned, of the UTF-8 text), shard and
    slot.  Slots of a shard run from 0 without gaps.  A null text counts as
    empty, rows that repeat a doc_id get slots of their own, other columns are
    ignored, and an empty table gives an empty result.  With fewer different
    texts than shards some shards stay empty.
    """
    text = F.col("text")
    rows = written(
        spark,
        docs.select(
            F.col("doc_id").cast("long"),
            text_bytes(text).alias("size"),
            F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
            text_cell(text).alias("cell"),
        ),
        "shard-sizes",
    )
    placed = rows.withColumn("shard", shard_of(F.col("cell"), plan_cuts(rows, shards))).withColumn(
        "lot", F.pmod(F.xxhash64("doc_id"), F.lit(LOTS)).cast("int")
    )
    earlier = Window.partitionBy("shard").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "lot")
        .agg(F.count("*").alias("rows"))
        .select("shard", "lot", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    )
    within = Window.partitionBy("shard", "lot").orderBy("doc_id", "text_crc32", "size")
    # At most shards * LOTS rows of three numbers are broadcast.
    return (
        placed.withColumn("place", F.row_number().over(within) - 1)
        .join(F.broadcast(offsets), ["shard", "lot"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).cast("long").alias("slot"))
    )
