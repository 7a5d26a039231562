"""Spelling variants: words that differ in one character, grouped under the most frequent form.

One inserted, deleted or replaced character changes at most two entries of a word's
letter multiset, read as a binary vector: one bit for the first ``e``, one for
the second, and so on. Vectors within that distance are found exactly by
partition and enumeration: the bits are dealt over parts, two of which can hold all
differences, so every choice of two parts gives a signature from the others. Near
words have a signature in common, an equi-join on signatures finds them, and
the edit distance decides.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.shared import Scratch, mix, written

# Runs of letters; A-Z are in lower case by then.
WORD = re.compile("[a-zÀ-ÿ]+")

# A task adds up this many different words before it hands them on.
WORDS_AT_ONCE = 200_000

# Parts of the letter vectors. More parts give more signatures, each closer to the whole word.
PARTS = 8
SIGNATURES = list(combinations(range(PARTS), 2))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def so_far() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            # Only ASCII letters have another case in UTF-8 bytes.
            counts.update(WORD.findall((text.as_py() or "").encode().lower().decode()))
            if len(counts) >= WORDS_AT_ONCE:
                yield so_far()
                counts.clear()
    yield so_far()


def word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` of every ``word`` in the texts of ``docs``, A-Z in lower case."""
    partial = docs.select(F.col("text").cast("string")).mapInArrow(_count_words, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


def letter_signatures(word: str) -> np.ndarray:
    """Signatures of a word's letter multiset; words within one edit share at least one."""
    seen: Counter[str] = Counter()
    bits = []
    for letter in word:
        seen[letter] += 1
        bits.append(ord(letter) << 32 | seen[letter])
    hashes = mix(np.array(bits, dtype=np.uint64))
    parts = np.zeros(PARTS, dtype=np.uint64)
    np.bitwise_xor.at(parts, (hashes >> np.uint64(32)).astype(np.int64) % PARTS, mix(hashes))
    whole = np.bitwise_xor.reduce(parts)
    return np.array([whole ^ parts[a] ^ parts[b] for a, b in SIGNATURES], dtype=np.uint64)


def _signer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, length, signature) rows: for its own length, and for the next, where a longer word can be near.

    Signatures differ by the parts left out and by the length they are for.
    """
    places = mix(np.arange(1, len(SIGNATURES) + 1, dtype=np.uint64))
    for batch in batches:
        for first in range(0, batch.num_rows, 2000):
            words = batch.column(0).slice(first, 2000).to_pylist()
            own = np.stack([letter_signatures(word) for word in words]) ^ places
            lengths = np.array([len(word) for word in words], dtype=np.uint64)
            keys = np.concatenate([mix(own + (lengths + np.uint64(more))[:, None]) for more in (0, 1)], axis=1)
            ends = np.arange(len(words) + 1, dtype=np.int32) * keys.shape[1]
            signatures = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(words), signatures], ["word", "signatures"])


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (``word``, ``near``), in both directions, of words that one edit turns into each other.

    An edit inserts, deletes or replaces one character. ``words`` has distinct
    words in ``word``.
    """
    signed = words.select("word").mapInArrow(_signer, "word string, signatures array<long>")
    half = len(SIGNATURES)
    own = signed.select(F.explode(F.slice("signatures", 1, half)).alias("signature"), "word")
    longer = signed.select(F.explode(F.slice("signatures", half + 1, half)).alias("signature"), "word")
    # Words of one length meet under that length, others under that of the longer
    # word. Both joins read the same shuffled signatures of ``own``.
    one = F.col("word").alias("one")
    alike = own.select("signature", one).join(own.hint("merge"), "signature").where("one < word and levenshtein(one, word, 1) = 1")
    grown = longer.select("signature", one).join(own.hint("merge"), "signature").where("levenshtein(one, word, 1) = 1")
    distinct = alike.union(grown).select("one", "word").distinct()
    return distinct.toDF("word", "near").union(distinct.select("word", "one"))


def _form_links(counts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Near words of every word that has some: their number, and the most frequent of them."""
    sized = pairs.join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best: Column = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near")))
    return sized.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))


def spelling_forms(spark: SparkSession, docs: DataFrame, shortest: int = 5, fewest: int = 3) -> DataFrame:
    """Every frequent word in the texts of ``docs`` (``text``), with the form it is a variant of.

    Words are runs of letters of ASCII and Latin-1, A-Z in lower case. They need at least ``shortest`` characters and ``fewest`` occurrences (``n``).
    A word's ``form`` is the most frequent of its near words, if that has at least
    twice its occurrences; ties go to the smallest word in code-point order.
    ``root`` is the last form that forms lead to, or the word itself. ``n_near``
    counts the near words, and ``form_n`` is the form's ``n``.

    Null and empty texts have no words. Repeated rows count again, other columns are
    ignored, and an empty table gives an empty result.
    """
    with Scratch(spark, "spelling") as scratch:
        counts = scratch.written(word_counts(docs).where((F.length("word") >= shortest) & (F.col("n") >= fewest)))
        found = _form_links(counts, near_words(counts))
        frequent = -F.col("best.less") >= 2 * F.col("n")
        forms = scratch.written(
            counts.join(found, "word", "left").select(
                "word",
                "n",
                F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                F.when(frequent, F.col("best.near")).alias("form"),
                F.when(frequent, -F.col("best.less")).alias("form_n"),
            )
        )
        # Every pass doubles the steps that a word has gone; occurrences double with every step.
        roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
        while True:
            roots = scratch.written(roots)
            further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
            if roots.join(further, "root", "left_semi").isEmpty():
                break
            roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        result = forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
        return written(spark, result, "spelling-forms")
