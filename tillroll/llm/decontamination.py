"""Finding benchmark items inside documents, small edits included.

An item may appear with up to ``ERROR_PERCENT`` percent of its words changed,
added or missing. It is split into one piece more than that budget, so wherever
it appears, at least one piece is untouched. Exact hits of pieces are found with
hashes over all documents; the text around each hit is then compared with the
item by Myers' bit-parallel edit distance, word by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.shared import LETTER_OR_DIGIT, text_slices, word_hashes

ERROR_PERCENT = 20

# Shorter items, such as the answer "Yes", occur in ordinary texts and show nothing.
LEAST_WORDS = 5

# Items are broadcast in blocks of at most this many bytes of text.
BLOCK_BYTES = 16 << 20

_FILTER_BITS = 22
_STEP = np.uint64(0x100000001B3)

MATCHES = "doc_id long, item_id long, errors int, first_word long, last_word long"


class Item(NamedTuple):
    item_id: int
    words: list[int]
    errors: int


class Match(NamedTuple):
    item_id: int
    errors: int
    first_word: int
    last_word: int


def edit_search(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """The least edit distance of ``pattern`` to any stretch of ``text``, and where it ends.

    One machine word (or long integer) holds a whole column of the distance
    table as differences of +1 and -1 between neighbours.
    """
    masks: dict[int, int] = {}
    for place, word in enumerate(pattern):
        masks[word] = masks.get(word, 0) | 1 << place
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    plus, minus = full, 0
    distance = best = len(pattern)
    end = 0
    for place, word in enumerate(text, 1):
        equal = masks.get(word, 0)
        diagonal = (((equal & plus) + plus) ^ plus) | equal | minus
        rise = minus | ~(diagonal | plus) & full
        fall = plus & diagonal
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        plus, minus = fall | ~(diagonal | rise) & full, rise & diagonal
        if distance < best:
            best, end = distance, place
    return best, end


def piece_bounds(words: int, errors: int) -> list[tuple[int, int]]:
    """Cut ``words`` words into ``errors + 1`` pieces of nearly equal length."""
    cuts = [words * i // (errors + 1) for i in range(errors + 2)]
    return list(zip(cuts[:-1], cuts[1:]))


def _runs(hashes: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """Hashes of every run of 1, 2, ... ``longest`` words."""
    run = np.zeros(len(hashes), dtype=np.uint64)
    with np.errstate(over="ignore"):
        for length in range(1, min(longest, len(hashes)) + 1):
            run = run[: len(hashes) - length + 1] * _STEP + hashes[length - 1 :]
            yield length, run


class Pieces:
    """The pieces of a block of items by length and hash."""

    def __init__(self, items: list[Item]):
        self.items = items
        self.places: dict[int, dict[int, list[tuple[int, int]]]] = {}
        for number, item in enumerate(items):
            for start, end in piece_bounds(len(item.words), item.errors):
                *_, (length, run) = _runs(np.array(item.words[start:end], dtype=np.uint64), end - start)
                self.places.setdefault(length, {}).setdefault(int(run[0]), []).append((number, start))
        self.filters = {}
        for length, places in self.places.items():
            self.filters[length] = np.zeros(1 << _FILTER_BITS, dtype=bool)
            self.filters[length][np.array(list(places), dtype=np.uint64) >> np.uint64(64 - _FILTER_BITS)] = True

    def hits(self, hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Item number, place of the piece in it and place in the text of every exact hit."""
        for length, run in _runs(hashes, max(self.places, default=0)):
            places = self.places.get(length)
            if places:
                for at in np.flatnonzero(self.filters[length][run >> np.uint64(64 - _FILTER_BITS)]).tolist():
                    for number, start in places.get(int(run[at]), ()):
                        yield number, start, at


def item_matches(pieces: Pieces, column: pa.Array) -> Iterator[tuple[int, Match]]:
    """Row and best match of every item in every text of a column."""
    for row, data, offsets in text_slices(column):
        hashes, bounds = word_hashes(data, offsets, LETTER_OR_DIGIT)
        best: dict[tuple[int, int], Match] = {}
        tried = set()
        for number, start, at in pieces.hits(hashes):
            item = pieces.items[number]
            text = int(np.searchsorted(bounds, at, side="right")) - 1
            if (text, number, at - start) in tried:
                continue
            tried.add((text, number, at - start))
            known = best.get((text, number))
            if known and known.errors == 0:
                continue
            low = max(int(bounds[text]), at - start - item.errors)
            high = min(int(bounds[text + 1]), at - start + len(item.words) + item.errors)
            window = hashes[low:high].tolist()
            errors, end = edit_search(item.words, window)
            if errors <= item.errors and (known is None or errors < known.errors):
                # Read backwards from its end, the match shows where it begins.
                _, length = edit_search(item.words[::-1], window[:end][::-1])
                first = low + end - length - int(bounds[text])
                best[text, number] = Match(item.item_id, errors, first, low + end - 1 - int(bounds[text]))
        for (text, _), match in sorted(best.items()):
            yield row + text, match


def read_items(benchmark: DataFrame, error_percent: int) -> Iterator[list[Item]]:
    """The items of ``benchmark`` (item_id, text) with enough words, in blocks of bounded size."""
    block, held = [], 0
    for item_id, text in benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator():
        data = np.frombuffer((text or "").encode(), dtype=np.uint8)
        words = word_hashes(data, np.array([0, len(data)]), LETTER_OR_DIGIT)[0].tolist()
        if len(words) >= LEAST_WORDS:
            block.append(Item(item_id, words, len(words) * error_percent // 100))
            held += len(data)
        if held >= BLOCK_BYTES:
            yield block
            block, held = [], 0
    if block:
        yield block


def _finder(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(shared.value)
        for batch in batches:
            found = list(item_matches(pieces, batch.column(1)))
            columns = [batch.column(0).take(pa.array([row for row, _ in found], pa.int64()))]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
            columns += [pa.array([match[i] for _, match in found], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *Match._fields])

    return run


def benchmark_matches(
    spark: SparkSession, docs: DataFrame, benchmark: DataFrame, error_percent: int = ERROR_PERCENT
) -> DataFrame:
    """Every appearance of an item of ``benchmark`` in a row of ``docs`` (``doc_id``, ``text``).

    Returns doc_id, item_id, errors (words changed, added or missing) and the
    words of the document, counted from 0, between which the best match lies.
    Words are runs of letters and digits, A-Z read as a-z.

    Null texts, texts without words and items of fewer than LEAST_WORDS words match nothing. Repeated rows of
    either table are each matched on their own. Other columns are ignored; an
    empty table gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    blocks = [
        rows.mapInArrow(_finder(spark.sparkContext.broadcast(block)), MATCHES) for block in read_items(benchmark, error_percent)
    ]
    return reduce(DataFrame.union, blocks) if blocks else spark.createDataFrame([], MATCHES)


def without_benchmark(
    spark: SparkSession, docs: DataFrame, benchmark: DataFrame, error_percent: int = ERROR_PERCENT
) -> DataFrame:
    """The rows of ``docs`` in which no item of ``benchmark`` appears, with all columns.

    Null texts, empty ones and those that contain only items of fewer than
    LEAST_WORDS words stay, repeated rows all stay or all go, and an empty
    table of either kind removes nothing.
    """

    def cleaner(shared, text: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pieces = Pieces(shared.value)
            for batch in batches:
                keep = np.ones(batch.num_rows, dtype=bool)
                keep[[row for row, _ in item_matches(pieces, batch.column(text))]] = False
                yield batch.filter(pa.array(keep))

        return run

    for block in read_items(benchmark, error_percent):
        docs = docs.mapInArrow(cleaner(spark.sparkContext.broadcast(block), docs.columns.index("text")), docs.schema)
    return docs
