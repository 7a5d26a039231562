"""Mixing sources to target weights without sorting the corpus.

Every document gets a hash. Per source, the words of all documents are summed
by hash bucket; the bucket in which the source's budget runs out is refined
with the next bits of the hash, until the threshold separates single documents.
Taking a document is then one comparison of its hash with its source's
threshold. Thresholds are nested: a document taken for a small budget is also
taken for every larger one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.shared import written

WORD = r"[^\x20\x09-\x0D]+"

BUCKET_BITS = 12
LEVELS = 5

# A mixture names a weight for every source, so their number is bounded by
# what someone can configure; beyond it, the driver refuses.
MOST_SOURCES = 20_000

PLAN = "source string, source_size long, target double, copies int, threshold long"


def word_count(text: Column) -> Column:
    """Words of a text: runs without ASCII white space. A null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mixture_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight, stopping each source at ``most`` times its size.

    What a stopped source cannot take is shared among the others by weight,
    until no source is above its limit.
    """
    targets = [0.0] * len(sizes)
    open_, rest = set(range(len(sizes))), float(total)
    while open_:
        weight = sum(weights[i] for i in open_)
        over = {i for i in open_ if rest * weights[i] / weight > most * sizes[i]}
        if not over:
            for i in open_:
                targets[i] = rest * weights[i] / weight
            break
        for i in sorted(over):
            targets[i] = float(most * sizes[i])
            rest -= targets[i]
        open_ -= over
    return targets


def _thresholds(spark: SparkSession, rows: DataFrame, budgets: dict[str | None, float]) -> dict[str | None, int]:
    """Per source, the hash below which documents add up to its budget."""
    state = {source: (0, budget) for source, budget in budgets.items() if budget > 0}
    done: dict[str | None, int] = {}
    for level in range(1, LEVELS + 1):
        if not state:
            break
        shift = (LEVELS - level) * BUCKET_BITS
        edges = spark.createDataFrame(
            [(source, prefix, budget) for source, (prefix, budget) in state.items()],
            "edge_source string, prefix long, budget double",
        )
        inside = F.col("source").eqNullSafe(F.col("edge_source")) & (
            F.shiftright("hash", shift + BUCKET_BITS) == F.col("prefix")
        )
        running = Window.partitionBy("edge_source").orderBy("bucket")
        # Summing happens before the exchange: at most 2**BUCKET_BITS rows a source remain.
        crossing = (
            rows.join(F.broadcast(edges), inside)
            .groupBy("edge_source", "budget", F.shiftright("hash", shift).alias("bucket"))
            .agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
            .withColumn("upto", F.sum("size").over(running))
            .where(F.col("upto") > F.col("budget"))
            .groupBy("edge_source")
            .agg(F.min(F.struct("bucket", "size", "rows", "upto", "budget")).alias("edge"))
            .collect()
        )
        found = {row.edge_source: row.edge for row in crossing}
        for source, (prefix, _) in list(state.items()):
            edge = found.get(source)
            if edge is None:
                # Rounding left the budget a hair above everything in the bucket.
                done[source] = (prefix + 1) << (shift + BUCKET_BITS)
                del state[source]
            elif edge["rows"] == 1 or level == LEVELS:
                rest = edge["budget"] - (edge["upto"] - edge["size"])
                done[source] = (edge["bucket"] + (2 * rest >= edge["size"])) << shift
                del state[source]
            else:
                state[source] = (edge["bucket"], edge["budget"] - (edge["upto"] - edge["size"]))
    return done


def plan_mixture(
    spark: SparkSession,
    rows: DataFrame,
    weights: Callable[[int], float],
    share: float,
    most: int,
) -> DataFrame:
    """Per source of ``rows`` (source, size, hash): its target, whole copies and threshold."""
    totals = rows.groupBy("source").agg(F.sum("size").alias("size")).limit(MOST_SOURCES + 1).collect()
    if len(totals) > MOST_SOURCES:
        raise ValueError(f"a mixture takes at most {MOST_SOURCES} sources")
    totals.sort(key=lambda row: (row.source is None, row.source or ""))
    sizes = [row["size"] for row in totals]
    targets = mixture_targets(sizes, [weights(i) for i in range(len(sizes))], share * sum(sizes), most)
    copies = [int(target // size) if size else 0 for target, size in zip(targets, sizes)]
    extra = {row.source: target - n * row["size"] for row, target, n in zip(totals, targets, copies)}
    thresholds = _thresholds(spark, rows, extra)
    return spark.createDataFrame(
        [
            (row.source, row["size"], target, n, thresholds.get(row.source, 0))
            for row, target, n in zip(totals, targets, copies)
        ],
        PLAN,
    )


def document_hash(doc_id: Column) -> Column:
    """LEVELS * BUCKET_BITS bits that decide in which order documents are taken."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - LEVELS * BUCKET_BITS)


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    weights: Callable[[int], float],
    share: float = 1.5,
    most: int = 2,
) -> DataFrame:
    """How often the mixture takes each row of ``docs`` (``doc_id``, ``text``, ``source``).

    ``weights`` gives the weight of the i-th source, sources being ordered by
    code point with null last. All sources together aim at ``share`` times all
    words; none aims at more than ``most`` times its own. Returns doc_id,
    source, size, source_size, target, copies (0 to ``most``) and taken (words
    taken, repeats counted).

    The choice depends on doc_id alone, so reruns agree and rows that repeat a
    doc_id are taken together. Null texts have no words, a null source is a
    source of its own, and an empty table gives an empty result.
    """
    rows = written(
        spark,
        docs.select(
            F.col("doc_id").cast("long"),
            F.col("source").cast("string"),
            word_count(F.col("text")).alias("size"),
            document_hash(F.col("doc_id").cast("long")).alias("hash"),
        ),
        "mixture-sizes",
    )
    plan = plan_mixture(spark, rows, weights, share, most).withColumnRenamed("source", "plan_source")
    times = F.col("copies") + (F.col("hash") < F.col("threshold")).cast("int")
    return (
        rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("plan_source")))
        .withColumn("copies", times)
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def take_mixture(
    spark: SparkSession, docs: DataFrame, weights: Callable[[int], float], share: float = 1.5, most: int = 2
) -> DataFrame:
    """The rows of ``docs`` that the mixture takes, each as often as it is taken."""
    rows = written(
        spark,
        docs.select(
            F.col("source").cast("string"),
            word_count(F.col("text")).alias("size"),
            document_hash(F.col("doc_id").cast("long")).alias("hash"),
        ),
        "mixture-sizes",
    )
    plan = plan_mixture(spark, rows, weights, share, most)
    plan = plan.select(*[F.col(name).alias(f"mixture {name}") for name in plan.columns])
    hash_ = document_hash(F.col("doc_id").cast("long"))
    times = F.col("mixture copies") + (hash_ < F.col("mixture threshold")).cast("int")
    return (
        docs.join(F.broadcast(plan), F.col("source").cast("string").eqNullSafe(F.col("mixture source")))
        .withColumn("mixture copy", F.explode(F.sequence(F.lit(0), times)))
        .where(F.col("mixture copy") > 0)
        .select(*docs.columns)
    )
