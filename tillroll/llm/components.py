"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import Scratch

# A task holds about this many nodes at most while it joins edges.
HELD_NODES = 1 << 20


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edges of a task as one edge for each node, to the smallest node that it reaches there.

    A node that reaches no smaller one has an edge to itself. Whenever the task
    holds many nodes, it hands them on and starts afresh.
    """
    above: dict[int, int] = {}

    def smallest(node: int) -> int:
        top = node
        while above[top] != top:
            top = above[top]
        while above[node] != top:
            above[node], node = top, above[node]
        return top

    def held() -> pa.RecordBatch:
        columns = [list(above), [smallest(node) for node in above]]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["high", "low"])

    for batch in batches:
        for one, other in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            above.setdefault(one, one)
            above.setdefault(other, other)
            one, other = smallest(one), smallest(other)
            above[max(one, other)] = min(one, other)
        if len(above) >= HELD_NODES:
            yield held()
            above.clear()
    yield held()


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Link every neighbour that is larger than a node to the node's smallest neighbour."""
    both = pairs.union(pairs.select("low", "high")).toDF("node", "next")
    smallest = both.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("low"))
    return both.where("next > node").join(smallest, "node").select(F.col("next").alias("high"), "low").distinct()


def _below_to_smallest(pairs: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of these."""
    smallest = pairs.groupBy("high").agg(F.min("low").alias("least"))
    others = pairs.join(smallest, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return smallest.toDF("high", "low").union(others).distinct()


def _finished(pairs: DataFrame) -> bool:
    """Whether every node hangs on one smaller node, which itself hangs on none."""
    ends = pairs.select("high", "low").union(pairs.select("low", F.lit(None).cast("long"))).toDF("node", "low")
    lows = ends.groupBy("node").agg(F.min("low").alias("least"), F.max("low").alias("most"), F.max(F.col("low").isNull()).alias("below"))
    return lows.where("least < most or (least is not null and below)").isEmpty()


def connected_components(scratch: Scratch, edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (two columns of longs) can reach.

    Returns (node, component). Tasks first join the edges that they read, so that
    one edge for each of their nodes remains, and then once more in as few tasks
    as can hold the nodes. Of a graph that needs several, both steps of a pass move
    edges towards smaller nodes without changing what is connected, until every
    node hangs on its component's smallest node. The number of passes grows with
    the logarithm of the longest path. Self-loops are allowed.
    """
    nodes = scratch.written(edges.mapInArrow(_joined, "high long, low long"))
    tasks = 1 + nodes.count() // HELD_NODES
    nodes = scratch.written(nodes.coalesce(tasks).mapInArrow(_joined, "high long, low long"))
    pairs = nodes.where("high > low")
    while tasks > 1 and not _finished(pairs):
        pairs = scratch.written(_below_to_smallest(_to_smallest(pairs)))
    # The smallest node of a component has an edge to itself.
    hanging = pairs.union(nodes.where("high = low")).toDF("node", "component")
    return hanging.groupBy("node").agg(F.min("component").alias("component"))
