"""Helpers that the operators of this package share: intermediate tables in
the shared work folder, and fast word hashing over Arrow string columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import work_folder

# Which bytes belong to a word: all but ASCII white space, or only letters and digits.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[ord("A") : ord("Z") + 1] += 32

LETTER = np.zeros(256, dtype=bool)
LETTER[ord("a") : ord("z") + 1] = True
LETTER[0x80:] = True

LETTER_OR_DIGIT = LETTER.copy()
LETTER_OR_DIGIT[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1)]] = True

# Text is worked on in slices of whole documents of about this many bytes, so
# that a task's memory does not depend on how many rows a batch has.
SLICE_BYTES = 2 << 20

_SPAN = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def written(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a new folder under the checkpoint directory and read it back.

    The later steps then start from files that every executor can read: a lost
    executor costs the tasks it was running and nothing before them.
    """
    path = work_folder(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


class Scratch:
    """Intermediate tables that are deleted, with their folder, when the block ends.

    The folder is new and lies under the checkpoint directory. While the block
    runs, shuffle files go as soon as the query that wrote them has ended, and
    large tables can be dropped before the end.
    """

    CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.tables = spark, work_folder(spark, name), 0
        self.paths: dict[DataFrame, str] = {}

    def __enter__(self) -> Scratch:
        self.before = self.spark.conf.get(self.CLEANUP, None)
        self.spark.conf.set(self.CLEANUP, "true")
        return self

    def written(self, frame: DataFrame) -> DataFrame:
        """Write ``frame`` to the folder and read it back, which cuts its lineage."""
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        frame.write.parquet(path)
        table = self.spark.read.schema(frame.schema).parquet(path)
        self.paths[table] = path
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that ``written`` returned and that no later step reads."""
        for table in tables:
            self._delete(self.paths.pop(table))

    def _delete(self, folder: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def __exit__(self, *_) -> None:
        if self.before is None:
            self.spark.conf.unset(self.CLEANUP)
        else:
            self.spark.conf.set(self.CLEANUP, self.before)
        self._delete(self.folder)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut an Arrow string column into runs of rows of about ``limit`` bytes.

    Yields the first row's index, the run's UTF-8 bytes and, for its rows, the
    offsets in them (one more than rows). A null is an empty text.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    everything = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1)
        yield row, everything[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop


def fold_case(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z and the accented capitals of Latin-1 in lower case."""
    folded = ASCII_LOWER[data]
    after = np.flatnonzero(data[:-1] == 0xC3) + 1
    capital = after[(data[after] >= 0x80) & (data[after] <= 0x9E) & (data[after] != 0x97)]
    folded[capital] += 0x20
    return folded


def in_fold(doc_id: Column, folds: int, held_out: int) -> Column:
    """Whether crc32 of the doc_id, as text, leaves ``held_out`` when divided by ``folds``.

    A null doc_id counts as an empty text.
    """
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds == held_out


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finishing steps of the splitmix64 generator)."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return values ^ (values >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < size:
        with np.errstate(over="ignore"):
            for name, factor in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, factor, dtype=np.uint64)
                steps[0] = 1
                _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def word_spans(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word of a slice of texts."""
    solid = in_word[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], solid[:-1]))
    after = np.concatenate((solid[1:], [False]))
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    return starts, ends


def word_hashes(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of each word of a slice, A-Z read as a-z.

    Returns the hashes in text order and, for the slice's rows, the offsets of
    their words. A word's hash is a polynomial of its bytes, taken from running
    sums over short spans, so no step works word by word.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    starts, ends = word_spans(data, offsets, in_word)
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    with np.errstate(over="ignore"):
        while first < len(starts):
            base = starts[first]
            last = max(first + 1, int(np.searchsorted(ends, base + _SPAN, side="right")))
            span = ASCII_LOWER[data[base : ends[last - 1]]].astype(np.uint64) + np.uint64(1)
            up, down = _power_tables(len(span) + 1)
            sums = np.zeros(len(span) + 1, dtype=np.uint64)
            np.cumsum(span * up[: len(span)], out=sums[1:])
            left, right = starts[first:last] - base, ends[first:last] - base
            hashes[first:last] = (sums[right] - sums[left]) * down[left]
            first = last
    return mix(hashes), np.searchsorted(starts, offsets)
