"""Token counts with a byte-pair tokenizer, without shuffling pre-tokens.

A byte-pair tokenizer first splits a text into pre-tokens and then encodes each
on its own, so a text's count is the sum over its pre-tokens. Lengths are
looked up in two tiers inside each task:

1. a table of frequent pre-tokens, broadcast once. It is the tokenizer's own
   vocabulary, which lists what was most frequent when it was trained, so its
   size is bounded by the vocabulary's and needs no pass over the corpus;
2. a cache in the worker process, filled by encoding whatever is new.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# How byte-level tokenizers of this family split a text.
PRE_TOKEN = regex.compile(r"""'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# Characters added to Unicode so lately that libraries disagree on whether they
# are letters; texts with them are encoded whole.
DISPUTED = regex.compile(
    "[\u0558\u058B\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7F1\uAB6C\uAB6D"
    "\U00010000-\U0001EFFF\U00020000-\U0010FFFF]"
)

# A worker's cache starts afresh beyond this many pre-tokens; longer ones than
# LONGEST_CACHED are encoded each time.
CACHED = 500_000
LONGEST_CACHED = 64

COUNTS = "doc_id long, n_bytes long, n_tokens long"


class Lengths(dict):
    """Token counts of pre-tokens; encodes and remembers what is missing."""

    def __init__(self, tokenizer: Tokenizer, frequent: dict[str, int]):
        super().__init__(frequent)
        self.tokenizer, self.frequent = tokenizer, frequent

    def __missing__(self, piece: str) -> int:
        count = self.encode(piece)
        if len(piece) <= LONGEST_CACHED:
            if len(self) >= len(self.frequent) + CACHED:
                self.clear()
                self.update(self.frequent)
            self[piece] = count
        return count

    def encode(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def count(self, text: str) -> int:
        """Tokens of a text that holds no special string."""
        if DISPUTED.search(text):
            return self.encode(text)
        return sum(map(self.__getitem__, PRE_TOKEN.findall(text)))


def splits_like_byte_level(description: dict) -> bool:
    """Whether counting by pre-token holds for a tokenizer's JSON description."""
    before = description.get("pre_tokenizer") or {}
    return (
        before.get("type") == "ByteLevel"
        and before.get("use_regex", True)
        and not before.get("add_prefix_space")
        and description.get("normalizer") is None
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in description.get("added_tokens", []))
    )


def frequent_lengths(tokenizer: Tokenizer) -> dict[str, int]:
    """Lengths of the vocabulary's entries that are pre-tokens themselves."""
    texts = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size(with_added_tokens=False))])
    whole = [t for t in texts if "\ufffd" not in t and not DISPUTED.search(t) and PRE_TOKEN.fullmatch(t)]
    return {t: len(e.ids) for t, e in zip(whole, tokenizer.encode_batch(whole, add_special_tokens=False))}


_lengths: dict[int, Lengths] = {}


def _counter(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        description, frequent = shared.value
        key = hash(description)
        if key not in _lengths:
            _lengths.clear()
            _lengths[key] = Lengths(Tokenizer.from_str(description), frequent)
        lengths = _lengths[key]
        special = [t["content"] for t in json.loads(description).get("added_tokens", [])]
        # Special strings count as one token each and cut the text where they stand.
        marks = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or "(?!)")
        for batch in batches:
            sizes, counts = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                parts = marks.split(text)
                sizes.append(len(text) if text.isascii() else len(text.encode()))
                counts.append(len(parts) - 1 + sum(map(lengths.count, parts)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    return run


def token_counts(spark: SparkSession, docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every row of ``docs`` (``doc_id``, ``text``), and whether it exceeds ``limit``.

    Counts equal those of the ``tokenizers`` library with the byte-level
    tokenizer in ``tokenizer_file``, without added begin or end tokens. The
    driver reads the file and sends it along, so executors need no copy.

    A null text counts as empty and has 0 tokens. Rows stay as they are,
    repeated or not; other columns are ignored; an empty table gives an empty
    result.
    """
    description = Path(tokenizer_file).read_text(encoding="utf-8")
    if not splits_like_byte_level(json.loads(description)):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level tokenizer")
    # Bounded by the vocabulary: about 50,000 short strings.
    shared = spark.sparkContext.broadcast((description, frequent_lengths(Tokenizer.from_str(description))))
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(_counter(shared), COUNTS).withColumn("over_limit", F.col("n_tokens") > limit)
