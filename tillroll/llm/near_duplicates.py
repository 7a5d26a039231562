"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents link when their shingle sets are at least ``similarity`` alike.
The join finds every such pair without comparing all of them:

* A document's *parity sketch* is a long row of bits in which each shingle flips
  one bit. The sketches of two documents differ in no more bits than their sets
  differ in shingles.
* Sizes fall into bands. Within a band, linked sets differ in at most ``errors``
  shingles, so of more than ``errors`` pieces of the sketches at least one is
  equal. Documents that share such a piece are candidates.
* Small pieces make documents with a common passage candidates, and chains of
  those can tie much of a corpus together. Where they do, documents that share a
  piece only stay candidates when short sketches of the two allow a link.
* Candidates are brought together once each and compared: first by short
  sketches, then exactly.

Only links that join something new are kept, so a large group of copies costs
one link per document.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.shared import Scratch, mix, text_slices, word_hashes, written

# Sizes of a band differ by this factor at most.
BAND_RATIO = 1.5

# A task compares at most this many documents, and documents of at most this
# many shingles in total (a single larger one excepted), with as many others.
BLOCK_ROWS = 2048
BLOCK_SHINGLES = 4 << 20

SHORT_SKETCH_BITS = 4096

# Sketches that travel with join keys have a bit for every shingle, up to this many.
KEY_SKETCH_BITS = 2048

# Join keys are moved in this many slices, one after the other.
KEY_SLICES = 4

# Where only large clusters send keys, a slice has at least this many documents.
SLICE_DOCUMENTS = 1 << 14


class Likeness(NamedTuple):
    """When documents link: words in a shingle, and the least similarity in percent."""

    words: int
    percent: int

    def errors(self, both_sizes: int) -> int:
        """Shingles in which linked sets of these sizes, added up, can differ."""
        return both_sizes * (100 - self.percent) // (100 + self.percent)


class Band(NamedTuple):
    first: int  # smallest size of the band
    pieces: int
    spare: int  # pieces that may be empty without a link going unseen


@cache
def band_starts() -> list[int]:
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, math.ceil(starts[-1] * BAND_RATIO)))
    return starts


def chance_at_most(count: int, mean: float) -> float:
    """Chance that a Poisson variable is at most ``count`` (roughly, for large means)."""
    if mean > 100:
        return (1 + math.erf((count + 0.5 - mean) / math.sqrt(2 * mean))) / 2
    term = total = math.exp(-mean)
    for n in range(1, count + 1):
        term *= mean / n
        total += term
    return total


@cache
def band(number: int, likeness: Likeness) -> Band:
    """The pieces of a band's sketches: one more than possible errors, plus some spare.

    Empty pieces are equal in unrelated documents and are not joined on. With as
    many spare pieces as are empty, some piece that is not empty is still equal.
    More spare pieces cost keys, fewer cost further sketches; the cheapest
    number is taken.
    """
    first, last = band_starts()[number], band_starts()[number + 1] - 1
    least = likeness.errors(2 * last) + 1
    if least == 1:
        return Band(first, 1, 0)
    # The smallest sets sketched here come from a band below.
    smallest = max(1, first * likeness.percent // 100)

    def cost(spare: int) -> float:
        pieces = least + spare
        return pieces / max(1e-9, chance_at_most(spare, pieces * math.exp(-smallest / pieces)))

    spare = min({least * percent // 100 for percent in range(0, 50, 2)} | {0, 1, 2}, key=cost)
    return Band(first, least + spare, spare)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """The distinct shingles (sorted hashes) of each text of a slice.

    A text with fewer words is one shingle; one without words has none.
    """
    hashes, places = word_hashes(data, offsets)
    with np.errstate(over="ignore"):
        rolled = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
        for place in range(words if len(rolled) else 0):
            rolled = rolled * np.uint64(0x100000001B3) + hashes[place : place + len(rolled)]
        rolled = mix(rolled)
    for start, end in zip(places[:-1], places[1:]):
        if end - start >= words:
            yield np.unique(rolled[start : end - words + 1])
        elif end > start:
            digest = hashlib.blake2b(hashes[start:end].tobytes(), digest_size=8).digest()
            yield np.frombuffer(digest, dtype=np.uint64)
        else:
            yield np.zeros(0, dtype=np.uint64)


def sketch_pieces(shingles: np.ndarray, number: int, likeness: Likeness) -> list[np.ndarray]:
    """Keys of the pieces of a set's parity sketch in a band; equal pieces have equal keys.

    A piece is 2**32 bits wide and held as the XOR of hashes of its bits, so that
    bits flipped twice cancel out. When more pieces than spare ones are empty,
    the set is also sketched with the next seed, until enough are filled. Of two
    sets, the one that stops first then shares a filled piece with the other.
    """
    _, pieces, spare = band(number, likeness)
    keys = []
    for seed in range(64):
        flips = mix(shingles ^ mix(np.array([seed + 1], dtype=np.uint64)))
        piece = ((flips >> np.uint64(32)) * np.uint64(pieces)) >> np.uint64(32)
        order = np.argsort(piece)
        piece, bits = piece[order], mix(flips[order] & np.uint64(0xFFFFFFFF))
        starts = np.flatnonzero(np.concatenate(([True], piece[1:] != piece[:-1])))
        parity = np.bitwise_xor.reduceat(bits, starts)
        filled = parity != 0
        where = piece[starts][filled] | np.uint64(seed << 40 | number << 48)
        keys.append(mix(parity[filled] ^ mix(where)))
        if pieces - int(filled.sum()) <= spare:
            break
    return keys


def piece_keys(shingles: np.ndarray, likeness: Likeness) -> np.ndarray:
    """All join keys of a set: those of its band and of every higher one that a linked set can be in."""
    if not len(shingles):
        return np.zeros(0, dtype=np.uint64)
    number = bisect_right(band_starts(), len(shingles)) - 1
    keys = sketch_pieces(shingles, number, likeness)
    while 100 * len(shingles) >= likeness.percent * band_starts()[number + 1]:
        number += 1
        keys += sketch_pieces(shingles, number, likeness)
    return np.concatenate(keys)


SKETCH_SCHEMA = "doc_id long, n_shingles long, set_key binary, keys array<long>, short binary"
SKETCH_COLUMNS = ["doc_id", "n_shingles", "set_key", "keys", "short"]


def key_sketch(shingles: np.ndarray) -> bytes:
    """The parity sketch of a set that travels with its join keys, lowest bit first."""
    bits = min(KEY_SKETCH_BITS, max(64, 1 << (len(shingles) - 1).bit_length())) if len(shingles) else 64
    flips = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((flips & 1).astype(bool), bitorder="little").tobytes()


def _sketcher(likeness: Likeness) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                sizes, digests, keys, shorts = [], [], [], []
                for shingles in shingle_sets(data, offsets, likeness.words):
                    sizes.append(len(shingles))
                    digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                    keys.append(piece_keys(shingles, likeness))
                    shorts.append(key_sketch(shingles))
                ends = np.concatenate(([0], np.cumsum([len(k) for k in keys]))).astype(np.int32)
                columns = [
                    batch.column(0).slice(row, len(sizes)),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys).view(np.int64))),
                    pa.array(shorts, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, SKETCH_COLUMNS)

    return run


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the documents of each key in rows sorted by key.

    A key's rows can continue in the next task; the first and the last key of a
    task are therefore returned as well, as rows that carry the key.
    """
    key = first = None
    for batch in batches:
        keys, docs = (batch.column(i).to_numpy() for i in (0, 1))
        if not len(keys):
            continue
        new = np.concatenate(([key is None or keys[0] != key], keys[1:] != keys[:-1]))
        starts = np.flatnonzero(new)
        heads = np.concatenate(([first if first is not None else 0], docs[starts]))[np.cumsum(new)]
        linked = heads != docs
        edges = [(heads[linked], docs[linked], keys[linked], np.zeros(int(linked.sum()), bool))]
        if key is None:
            edges.append((docs[:1], docs[:1], keys[:1], np.ones(1, bool)))
        key, first = keys[-1], heads[-1]
        for low, high, at, open_ in edges:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (low, high, at, open_)], ["a", "b", "key", "open"])
    if key is not None:
        columns = [pa.array([int(x)]) for x in (first, first, key)]
        yield pa.RecordBatch.from_arrays([*columns, pa.array([True])], ["a", "b", "key", "open"])


EDGE_SCHEMA = "a long, b long, key long, open boolean"


def _connector(likeness: Likeness) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Like ``_neighbours``, but links documents of a key only where their sketches allow it.

    The first and the last key of a task may continue in another one, and a key
    of very many documents would not fit into memory. Their documents are all linked.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = head = None
        group: list[tuple[int, int, bytes]] = []
        link_all = True
        for batch in batches:
            edges = []
            for now, *document in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if now != key:
                    edges += [(a, b, key, False) for a, b in possible_links(group, likeness)]
                    if key is None:
                        edges.append((document[0], document[0], now, True))
                    link_all, key, head, group = key is None, now, document[0], []
                if len(group) == BLOCK_ROWS:
                    edges += [(head, other[0], key, False) for other in group]
                    link_all, group = True, []
                if link_all:
                    edges.append((head, document[0], key, False))
                else:
                    group.append(tuple(document))
            yield _edge_batch(edges)
        if key is not None:
            yield _edge_batch([(head, other[0], key, False) for other in group] + [(head, head, key, True)])

    return run


def _edge_batch(edges: list[tuple[int, int, int, bool]]) -> pa.RecordBatch:
    types = {"a": pa.int64(), "b": pa.int64(), "key": pa.int64(), "open": pa.bool_()}
    columns = [pa.array([edge[i] for edge in edges], kind) for i, kind in enumerate(types.values())]
    return pa.RecordBatch.from_arrays(columns, list(types))


def possible_links(group: list[tuple[int, int, bytes]], likeness: Likeness) -> list[tuple[int, int]]:
    """Edges that connect all documents (doc_id, size, key sketch) whose sketches allow a link."""
    if len(group) < 2:
        return []
    group = sorted(group, key=lambda document: document[1])
    sketches = [int.from_bytes(sketch, "little") for _, _, sketch in group]
    part = list(range(len(group)))
    found = []
    for one, (doc, size, sketch) in enumerate(group):
        if len(found) == len(group) - 1:
            break
        bits = 8 * len(sketch)
        for other in range(one + 1, len(group)):
            if group[other][1] * likeness.percent > 100 * size:
                break
            if part[other] == part[one]:
                continue
            # The larger set's sketch can be longer; its halves are laid over each other.
            folded, length = sketches[other], 8 * len(group[other][2])
            while length > bits:
                length //= 2
                folded = (folded >> length) ^ (folded & ((1 << length) - 1))
            if (folded ^ sketches[one]).bit_count() <= likeness.errors(size + group[other][1]):
                found.append((doc, group[other][0]))
                old = part[other]
                part = [part[one] if label == old else label for label in part]
    return found


def edges_by_key(
    scratch: Scratch, rows: DataFrame, linker: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], count: int = KEY_SLICES
) -> DataFrame:
    """Edges (a, b, key) that ``linker`` finds between the documents of each key.

    ``count`` slices of the keys are sorted one after the other, which keeps the shuffle files on disk at any time small. Ranges of (key,
    doc_id) spread a key that very many documents share over several tasks.
    """
    slices = []
    for number in range(count):
        in_order = rows.where(F.pmod("key", F.lit(count)) == number).repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id")
        slices.append(scratch.written(in_order.mapInArrow(linker, EDGE_SCHEMA)))
    edges = reduce(DataFrame.union, slices)
    # Two rows a task at most.
    ends = edges.where("open").groupBy("key").agg(F.min("a").alias("b"), F.collect_set("a").alias("ends"))
    bridges = ends.select(F.explode("ends").alias("a"), "b", "key")
    return edges.where("not open").select("a", "b", "key").union(bridges.where("a != b"))


def candidate_edges(scratch: Scratch, sketches: DataFrame) -> DataFrame:
    """Edges (a, b, key) that connect all documents with an equal piece."""
    rows = sketches.select(F.explode("keys").alias("key"), "doc_id")
    return edges_by_key(scratch, rows, _neighbours)


def cluster_blocks(candidates: DataFrame) -> DataFrame:
    """Clusters of two and more documents, with the number of blocks to compare them in."""
    sizes = candidates.groupBy("cluster").agg(F.count("*").alias("rows"), F.sum("n_shingles").alias("shingles")).where("rows > 1")
    blocks = F.ceil(F.greatest(F.col("rows") / BLOCK_ROWS, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    return sizes.select("cluster", blocks.alias("blocks"))


def split_clusters(scratch: Scratch, candidates: DataFrame, edges: DataFrame, likeness: Likeness) -> DataFrame:
    """``candidates`` with the clusters that are too large for a task taken apart.

    Documents of such a cluster stay together where a chain of documents leads
    from one to the other, each sharing a piece with the next and having a
    sketch that allows a link. Every true link is such a chain.
    """
    large = scratch.written(cluster_blocks(candidates).where("blocks > 1").select("cluster"))
    if large.isEmpty():
        return candidates
    members = scratch.written(candidates.join(large, "cluster", "left_semi").select("doc_id", "n_shingles", "short"))
    shared = edges.select("key", F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    rows = shared.join(members.hint("merge"), "doc_id").select("key", "doc_id", "n_shingles", "short")
    count = min(KEY_SLICES, 1 + members.count() // SLICE_DOCUMENTS)
    parts = connected_components(scratch, edges_by_key(scratch, rows, _connector(likeness), count).select("a", "b"))
    apart = members.join(parts.toDF("doc_id", "cluster"), "doc_id").select("doc_id", "cluster", "n_shingles")
    whole = candidates.join(large, "cluster", "left_anti").select("doc_id", "cluster", "n_shingles")
    return scratch.written(whole.union(apart))


def short_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Parity sketches of one length, as rows of 64-bit words."""
    rows = [
        np.packbits((np.bincount((s % np.uint64(SHORT_SKETCH_BITS)).astype(np.int64), minlength=SHORT_SKETCH_BITS) & 1).astype(bool))
        for s in sets
    ]
    return np.stack(rows).view(np.uint64)


def links(ids: np.ndarray, sides: np.ndarray, sets: list[np.ndarray], likeness: Likeness) -> list[tuple[int, int]]:
    """Links between documents of different sides that join something new.

    Documents of side 0 are compared with each other; otherwise only across sides.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, sides, sets = ids[order], sides[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    sketches = short_sketches(sets)
    group = np.arange(len(sets))
    across = len(np.unique(sides)) > 1
    found = []
    for one in range(len(sets) - 1):
        stop = int(np.searchsorted(sizes, sizes[one] * 100 // likeness.percent, side="right"))
        others = np.arange(one + 1, stop)
        others = others[group[others] != group[one]]
        if across:
            others = others[sides[others] != sides[one]]
        differing = np.bitwise_count(sketches[others] ^ sketches[one]).sum(axis=1)
        budget = (sizes[others] + sizes[one]) * (100 - likeness.percent) // (100 + likeness.percent)
        for other in others[differing <= budget]:
            if group[other] == group[one]:
                continue
            at = np.minimum(np.searchsorted(sets[other], sets[one]), sizes[other] - 1)
            shared = int((sets[other][at] == sets[one]).sum())
            if 100 * shared >= likeness.percent * (int(sizes[one]) + int(sizes[other]) - shared):
                found.append((int(ids[one]), int(ids[other])))
                group[group == group[other]] = group[one]
    return found


def _verifier(likeness: Likeness) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        sets: list[np.ndarray] = []
        for _, data, offsets in text_slices(table.column("text").combine_chunks()):
            sets += shingle_sets(data, offsets, likeness.words)
        ids, sides = table.column("doc_id").to_numpy(), table.column("side").to_numpy()
        filled = np.array([len(s) > 0 for s in sets])
        found = links(ids[filled], sides[filled], [s for s in sets if len(s)], likeness) if filled.any() else []
        return pa.table({name: pa.array([pair[i] for pair in found], pa.int64()) for i, name in enumerate("ab")})

    return run


def verified_links(docs: DataFrame, candidates: DataFrame, likeness: Likeness) -> DataFrame:
    """Links within the clusters of ``candidates`` (doc_id, cluster, n_shingles).

    A cluster too large for a task is cut into blocks, and every pair of blocks
    is compared in a task of its own. The candidates grow with the corpus, so
    their texts are always fetched by a merge join, never by broadcasting them.
    """
    placed = (
        candidates.join(cluster_blocks(candidates), "cluster")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("doc_id", "cluster", "block", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    )
    return (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .join(placed.hint("merge"), "doc_id")
        .select("cluster", "one", "two", "doc_id", (F.col("block") - F.col("one")).cast("int").alias("side"), "text")
        .groupBy("cluster", "one", "two")
        .applyInArrow(_verifier(likeness), "a long, b long")
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicates among the rows of ``docs`` (``doc_id``, ``text``).

    Documents link when the sets of their ``words``-word shingles, A-Z read as
    a-z, have a Jaccard similarity of at least ``percent`` / 100. Returns doc_id,
    n_shingles (size of the set) and component_id: the smallest doc_id that is
    reachable by links, itself included.

    A text with fewer words is one shingle. Null texts and texts without words
    have an empty set and link with nothing. Rows that repeat a doc_id are one
    document and reach what any of them reaches; rows without a doc_id link with
    nothing. Other columns are ignored, and an empty table gives an empty result.
    """
    likeness = Likeness(words, percent)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    with Scratch(spark, "near-duplicates") as scratch:
        sketches = scratch.written(texts.mapInArrow(_sketcher(likeness), SKETCH_SCHEMA))
        # Equal sets need no comparison: the smallest doc_id stands for all, and only its keys are sent.
        sets = scratch.written(
            sketches.where("n_shingles > 0 and doc_id is not null")
            .groupBy("set_key")
            .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("short").alias("short"))
        )
        sizes = scratch.written(sketches.select("doc_id", "n_shingles", "set_key"))
        # The keys take as much disk as the texts: they are moved in slices, and each copy goes once it has served.
        sent = sketches.join(sets.select("doc_id", "set_key"), ["doc_id", "set_key"], "left_semi")
        part = F.pmod(F.xxhash64("doc_id"), F.lit(KEY_SLICES))
        parts = [scratch.written(sent.where(part == number).select("doc_id", "keys")) for number in range(KEY_SLICES)]
        scratch.drop(sketches)
        sharing = candidate_edges(scratch, reduce(DataFrame.union, parts))
        scratch.drop(*parts)
        clusters = scratch.written(connected_components(scratch, sharing.select("a", "b")))
        candidates = sets.join(clusters.toDF("doc_id", "cluster"), "doc_id").select("doc_id", "cluster", "n_shingles", "short")
        candidates = split_clusters(scratch, scratch.written(candidates), sharing, likeness)
        edges = verified_links(texts, candidates, likeness)
        components = scratch.written(connected_components(scratch, edges))
        classes = sets.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
            "set_key", F.coalesce("component", "doc_id").alias("component")
        )
        result = sizes.join(classes, "set_key", "left")
        return written(
            spark, result.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")), "near-duplicate-groups"
        )


def without_near_duplicates(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near-duplicates of ``docs``, with all columns.

    The smallest doc_id stays. Rows that repeat a doc_id stand for one document if
    their texts are equal, and for different ones otherwise; these only go if they
    are near-duplicates. Rows without a doc_id stay.
    """
    key, doc_id = "document_key_of_near_duplicates", F.col("doc_id").cast("long")
    repeated = written(spark, docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    keyed = docs.withColumn(key, doc_id)
    unique = repeated.isEmpty()
    if not unique:
        # Each text of a repeated id gets a key of its own, beyond the ids in use.
        own = F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
        again = repeated.select(doc_id.alias(key), F.lit(True).alias(f"{key}_again"))
        keyed = keyed.join(again, key, "left").withColumn(key, F.when(F.col(f"{key}_again"), own).otherwise(F.col(key)))
    groups = near_duplicates(spark, keyed.select(F.col(key).alias("doc_id"), "text"), words, percent)
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias(key)).distinct()
    # The anti join also keeps rows without a key.
    kept = keyed.join(copies.hint("merge"), key, "left_anti")
    if not unique:
        kept = kept.where(F.col(key).isNotNull()).dropDuplicates([key]).unionByName(kept.where(F.col(key).isNull()))
    return kept.select(*docs.columns)
