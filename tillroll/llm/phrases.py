"""Phrases whose words belong together, counted through a dictionary of chunks.

Texts repeat themselves and each other. They are therefore parsed before anything is
counted: wherever two neighbouring words form a *trigger* (their hash leaves no
remainder), one chunk ends with them and the next one begins with them. Where
chunks end depends only on the words around, so equal passages give equal
chunks wherever they stand. The dictionary holds every different chunk with its
frequency, and phrases are counted inside each chunk once, with that weight.

Most phrases of three words are rare, and so is one of the two pairs in most of
them. Pairs are counted first; a bitmap of fixed size then tells which may be
frequent, and only phrases made of such pairs are counted. The more frequent pairs
there are, the more rare phrases it lets through, but never does it hide a frequent one.

Neighbouring chunks share their trigger words, which is as much as a phrase of
three words can reach over. A phrase that starts in the shared words is counted in
the later chunk only; the last chunk of a piece of text ends with a mark and
counts everything.

Phrases are counted as the 64-bit hashes of their words, which numpy and Spark add up
several times faster than text. Only the best phrases are spelled out at the end. Among
a hundred million different words, two share a hash with a chance of one in 3,000.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.shared import Scratch, mix, text_slices, word_hashes, word_spans, written

LONGEST = 3  # words in a phrase
SHARED = LONGEST - 1  # words that neighbouring chunks share

# One in so many pairs of words is a trigger.
TRIGGER_EVERY = 8

# No phrase goes over these characters; space and tab stand between its words.
BREAK = np.zeros(256, dtype=bool)
BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
IN_WORD = ~BREAK
IN_WORD[[0x20, 0x09]] = False

END = "\n"  # marks the last chunk of a piece

# Bits of the bitmap of frequent pairs: 8 MB.
PAIR_BITS = 1 << 26

# A task adds up this many different chunks before it hands them on.
ENTRIES_AT_ONCE = 200_000

# A task counts the phrases in about this many bytes of chunks at a time.
BLOCK_BYTES = 8 << 20

# The hashes of a phrase's words and its language, 0 where it has no word. Single words
# have their text and language, too; longer phrases are null there, which keeps them short.
PHRASE = ["w1", "w2", "w3", "lang", "word"]
PHRASE_COUNTS = "w1 long, w2 long, w3 long, lang string, word string, f long"


def chunks(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, str]]:
    """Row and text of every chunk of a slice of texts, words joined by single spaces."""
    starts, ends = word_spans(data, offsets, IN_WORD)
    if not len(starts):
        return
    hashes, places = word_hashes(data, offsets, IN_WORD)
    breaks = np.cumsum(BREAK[data])
    last = np.ones(len(starts), dtype=bool)  # of its piece
    last[:-1] = breaks[ends[:-1] - 1] != breaks[starts[1:]]
    last[places[1:][places[1:] > 0] - 1] = True
    with np.errstate(over="ignore"):
        pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:])
    # A chunk starts with a trigger or a piece.
    first = np.concatenate(([True], last[:-1]))
    first[:-1] |= (pairs % np.uint64(TRIGGER_EVERY) == 0) & ~last[:-1]
    opens = np.flatnonzero(first)
    piece_ends = np.flatnonzero(last)
    # It ends after the next trigger's words, or with its piece.
    stops = np.concatenate((opens[1:], [len(starts)])) - 1
    final = last[stops]
    stops = np.where(final, stops, stops + SHARED)
    rows = np.searchsorted(places, opens, side="right") - 1
    text = data.tobytes().lower()
    for row, start, end, closes in zip(rows.tolist(), starts[opens].tolist(), ends[stops].tolist(), final.tolist()):
        chunk = b" ".join(text[start:end].split()).decode()
        yield row, chunk + END if closes else chunk


class Counts(dict):
    """A Counter of texts for each language."""

    def __missing__(self, lang: str) -> Counter[str]:
        self[lang] = Counter()
        return self[lang]

    def handed_on(self, names: list[str], least: int = ENTRIES_AT_ONCE) -> Iterator[pa.RecordBatch]:
        """Everything counted so far, if that is at least ``least`` entries; the counts start afresh."""
        if sum(map(len, self.values())) < least:
            return
        for lang, counts in self.items():
            columns = [pa.repeat(pa.scalar(lang, pa.string()), len(counts)), pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names)
        self.clear()


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, names = Counts(), ["lang", "chunk", "n"]
    for batch in batches:
        langs = batch.column(0).to_pylist()
        for row, data, offsets in text_slices(batch.column(1)):
            for at, chunk in chunks(data, offsets):
                counts[langs[row + at]][chunk] += 1
            yield from counts.handed_on(names)
    yield from counts.handed_on(names, 0)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches of about ``BLOCK_BYTES``."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(part.nbytes for part in waiting) >= BLOCK_BYTES:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
            waiting = []
    if waiting:
        yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()


def _added_up(keys: list[np.ndarray], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of every different combination of ``keys``, and the sum of its weights."""
    if not len(weights):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    together = np.zeros(len(weights), dtype=np.uint64)
    for key in keys:
        together = mix(together ^ key)
    order = np.argsort(together)
    new = np.zeros(len(order), dtype=bool)
    new[0] = True
    for key in keys:
        ordered = key[order]
        new[1:] |= ordered[1:] != ordered[:-1]
    firsts = np.flatnonzero(new)
    return order[firsts], np.add.reduceat(weights[order], firsts)


def _pair_place(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The bit of a pair of words, as in ``_bitmap``."""
    return ((first ^ (second >> np.uint64(20))) & np.uint64(PAIR_BITS - 1)).astype(np.int64)


def _counter(bitmap: Broadcast | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts words and pairs or, with the bitmap of frequent pairs, the phrases of three words that they allow."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            langs = block.column(0).dictionary_encode()
            codes, weights = langs.indices.to_numpy(), block.column(2).to_numpy()
            seeds = np.array([int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) for name in langs.dictionary.to_pylist()], np.uint64)
            for row, data, offsets in text_slices(block.column(1), BLOCK_BYTES):
                hashes, places = word_hashes(data, offsets, IN_WORD)
                rows = np.repeat(np.arange(len(places) - 1), np.diff(places))
                to_end = places[1:][rows] - np.arange(len(hashes))
                final = data[offsets[1:] - 1] == ord(END)
                counted = final[rows] | (to_end > SHARED)
                lang, weight = codes[row:][rows], weights[row:][rows]
                hashes = mix(hashes ^ seeds[lang])
                for length in (1, 2) if bitmap is None else (LONGEST,):
                    at = np.flatnonzero(counted & (to_end >= length))
                    if bitmap is not None:
                        bits = np.frombuffer(bitmap.value, dtype=np.uint8)
                        for i in range(LONGEST - 1):
                            place = _pair_place(hashes[at + i], hashes[at + i + 1])
                            at = at[(bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1]
                    found, f = _added_up([hashes[at + i] for i in range(length)], weight[at])
                    at = at[found]
                    words = [hashes[at + i].view(np.int64) if i < length else np.zeros(len(at), np.int64) for i in range(LONGEST)]
                    names = texts = pa.nulls(len(at), pa.string())
                    if length == 1:
                        starts, ends = word_spans(data, offsets, IN_WORD)
                        text = data.tobytes()
                        texts = pa.array([text[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())], pa.string())
                        names = langs.dictionary.take(pa.array(lang[at]))
                    yield pa.RecordBatch.from_arrays([*map(pa.array, words), names, texts, pa.array(f)], [*PHRASE, "f"])

    return run


def _bitmap(pairs: DataFrame) -> bytes:
    """The places of ``pairs`` (``w1``, ``w2``) as bits, lowest first; at most ``PAIR_BITS`` / 64 rows are fetched."""
    place = F.col("w1").bitwiseXOR(F.shiftrightunsigned("w2", 20)).bitwiseAND(F.lit(PAIR_BITS - 1))
    blocks = pairs.select(place.alias("place")).groupBy(F.floor(F.col("place") / 64).cast("int").alias("block"))
    rows = blocks.agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 AS int))")).alias("bits")).toArrow()
    bits = np.zeros(PAIR_BITS // 64, dtype="<i8")
    bits[rows.column("block").to_numpy()] = rows.column("bits").to_numpy()
    return bits.tobytes()


def phrase_counts(scratch: Scratch, docs: DataFrame, fewest: int) -> DataFrame:
    """Occurrences ``f`` of all words, and of phrases with at least ``fewest``, per language, as ``PHRASE_COUNTS``."""
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    parsed = texts.mapInArrow(_parse, "lang string, chunk string, n long")
    dictionary = scratch.written(parsed.groupBy("lang", "chunk").agg(F.sum("n").alias("n")))

    def counted(bitmap: Broadcast | None = None) -> DataFrame:
        # Tasks have added up their phrases already, so these are shuffled without another try.
        partial = dictionary.mapInArrow(_counter(bitmap), PHRASE_COUNTS).repartition("w1", "w2", "w3")
        counts = partial.groupBy(*PHRASE).agg(F.sum("f").alias("f"))
        return scratch.written(counts.where(F.col("word").isNotNull() | (F.col("f") >= fewest)))

    shorter = counted()
    bitmap = scratch.spark.sparkContext.broadcast(_bitmap(shorter.where("word is null")))
    return shorter.union(counted(bitmap))


def _spelled(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``phrases`` with their text in ``phrase``, words joined by single spaces."""
    for i in range(1, LONGEST + 1):
        phrases = phrases.join(words.select(F.col("w1").alias(f"w{i}"), F.col("word").alias(f"text{i}")), f"w{i}", "left")
    return phrases.withColumn("phrase", F.concat_ws(" ", *[f"text{i}" for i in range(1, LONGEST + 1)]))


def _best(phrases: DataFrame, words: DataFrame, most: int) -> DataFrame:
    """The first ``most`` phrases of each language, spelled out and ranked.

    Each language is first ranked in parts, with all ties, so that few phrases need
    their text. The text then decides ties, again in parts first.
    """
    best = [F.desc("score"), F.desc("a")]
    order = [*best, F.asc("phrase")]
    in_part = phrases.withColumn("part", F.pmod(F.xxhash64("w1", "w2", "w3"), F.lit(64)))
    part = Window.partitionBy("lang", "part")
    near_top = in_part.withColumn("place", F.rank().over(part.orderBy(*best))).where(F.col("place") <= most)
    top = _spelled(near_top, words).withColumn("place", F.row_number().over(part.orderBy(*order))).where(F.col("place") <= most)
    ranked = top.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= most).withColumn("rank", F.col("rank").cast("long"))


def collocations(spark: SparkSession, docs: DataFrame, fewest: int = 10, most: int = 2000) -> DataFrame:
    """The phrases of two or three words in ``docs`` (``lang``, ``text``) that belong together most.

    A phrase needs ``fewest`` occurrences ``a``. Cut into two, it scores
    ``1000000 * a * a / (l * r)``, rounded down, where ``l`` and ``r`` are the
    occurrences of its parts; the cut with the lowest score counts. Phrases that
    are part of a longer one in at least half of their occurrences are left out.
    Returns the ``most`` best of each language with ``n``, the language's words.

    A null language is ``und``, and a null text is empty. A-Z count as lower case.
    Repeated rows count again, other columns are ignored, and an empty table gives
    an empty result.
    """
    with Scratch(spark, "phrases") as scratch:
        counts = phrase_counts(scratch, docs, fewest)
        words = counts.where("word is not null")
        totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
        # A part occurs at least as often as the whole.
        frequent = counts.where(F.col("f") >= fewest)
        whole = frequent.where("word is null").select("w1", "w2", "w3", F.col("f").alias("a"))

        # Both parts of every cut, as the hashes of at most two words.
        cuts = whole.selectExpr(
            "*",
            """inline(filter(array(
                named_struct('k', 1, 'left1', w1, 'left2', 0L, 'right1', w2, 'right2', w3),
                named_struct('k', 2, 'left1', w1, 'left2', w2, 'right1', w3, 'right2', 0L)
            ), cut -> cut.k = 1 or w3 != 0))""",
        )
        # The first cut begins with a single word, which knows the language.
        part = frequent.where("w3 = 0").select("w1", "w2", "f", "lang")
        sized = cuts.join(part.toDF("left1", "left2", "l", "lang"), ["left1", "left2"]).join(
            part.drop("lang").toDF("right1", "right2", "r"), ["right1", "right2"]
        )
        # Decimals hold the products exactly; the score is at most a million.
        a, l, r = (f"cast({name} AS decimal(15, 0))" for name in "alr")
        scored = sized.withColumn("score", F.expr(f"1000000 * ({a} * {a}) div ({l} * {r})"))
        lowest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
        candidates = scored.groupBy("w1", "w2", "w3", "a").agg(lowest, F.max("lang").alias("lang"))

        inside = whole.where("w3 != 0").selectExpr(
            "a AS longer", "inline(array(named_struct('w1', w1, 'w2', w2, 'w3', 0L), named_struct('w1', w2, 'w2', w3, 'w3', 0L)))"
        )
        longest = inside.groupBy("w1", "w2", "w3").agg(F.max("longer").alias("longer"))
        kept = candidates.join(longest, ["w1", "w2", "w3"], "left").where("longer is null or 2 * longer < a")
        best = _best(kept.select("lang", "w1", "w2", "w3", "a", "cut.l", "cut.r", "cut.score"), words, most).join(F.broadcast(totals), "lang")
        return written(spark, best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score"), "collocations")
