"""Language identification with a string kernel.

Two texts are similar when they share many of the n-grams that occur in them,
for all lengths up to ``LONGEST`` bytes at once (a blended-spectrum presence
kernel, normalised by the number of n-grams of each). One-versus-rest kernel
ridge regression on Nystroem landmarks learns the languages. The kernel is
linear in the presence vectors, so the landmarks and their coefficients fold
into one weight per n-gram and language, and a batch of texts is scored by one
matrix product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.shared import LETTER, fold_case, in_fold, text_slices

LONGEST = 3
FEATURES = 1 << 15
ROWS_AT_ONCE = 64

# The model is fitted on at most SAMPLE labelled texts a language, of which
# every LANDMARK_STEP-th is a landmark, and knows at most MOST_LANGUAGES.
SAMPLE = 300
LANDMARK_STEP = 4
MOST_LANGUAGES = 200
RIDGE = 1e-3

UNDETERMINED = "und"

# Below this score every language's classifier clearly says no.
LEAST_SCORE = 0.3

# A text may have MARGIN times the share of strange n-grams that all but one in a
# hundred unseen texts of its language stay under, and at least LEAST_STRANGE. A
# short text may have more, as a single name weighs much in it.
PARTS = 5
MARGIN = 3.0
LEAST_STRANGE = 0.1

PREDICTIONS = "doc_id long, held_out boolean, lang_pred string, score double"


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # n-grams x languages
    known: np.ndarray  # languages x n-grams: which occur in the texts of each
    most_strange: np.ndarray  # per language, the share of unknown n-grams that its texts may have


def presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which hashed n-grams occur in each text: one row of 0 and 1 per text.

    Letters are compared in lower case; everything else counts as a space.
    """
    rows = len(offsets) - 1
    found = np.zeros((rows, FEATURES), dtype=np.uint8)
    if not len(data):
        return found
    folded = fold_case(data)
    folded = np.where(LETTER[folded], folded, np.uint8(0x20)).astype(np.uint32)
    row_start = np.repeat(np.arange(rows, dtype=np.int64) * FEATURES, np.diff(offsets))
    flat, gram = found.reshape(-1), np.zeros(len(folded), dtype=np.uint32)
    for length in range(1, LONGEST + 1):
        count = len(folded) - length + 1
        if count <= 0:
            break
        gram = (gram[:count] << np.uint32(8)) | folded[length - 1 :]
        code = ((gram + np.uint32(length << 24)) * np.uint32(0x9E3779B1)) >> np.uint32(17)
        # N-grams that reach into the next text go to the first feature, which is cleared.
        over = (offsets[1:, None] - np.arange(1, length)).reshape(-1)
        code[over[(over >= np.repeat(offsets[:-1], length - 1)) & (over < count)]] = 0
        flat[row_start[:count] + code] = 1
    found[:, 0] = 0
    return found


def strange_share(found: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The language that knows most n-grams of each text, and the share that is strange.

    An n-gram is strange when neither this language nor the next best has it, so
    a text in two known languages has few of them.
    """
    order = np.argsort(-(found.astype(np.float32) @ known.T.astype(np.float32)), axis=1, kind="stable")
    familiar = known[order[:, 0]] | known[order[:, min(1, len(known) - 1)]]
    return order[:, 0], 1 - (found & familiar).sum(axis=1) / np.maximum(found.sum(axis=1), 1)


def learn_known(vectors: np.ndarray, labels: np.ndarray, languages: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of each language, and how many others its texts may have.

    The limit comes from texts that are left out in turn. Neighbours are left out
    together, as copies of a text stand side by side.
    """
    own = [labels == language for language in languages]
    texts = np.stack([vectors[rows].sum(axis=0, dtype=np.int32) for rows in own])
    strange = np.ones(len(labels))
    for part in np.array_split(np.arange(len(labels)), PARTS):
        inside = np.stack([vectors[part][rows[part]].sum(axis=0, dtype=np.int32) for rows in own])
        for start in range(0, len(part), ROWS_AT_ONCE):
            some = part[start : start + ROWS_AT_ONCE]
            strange[some] = strange_share(vectors[some], (texts > inside).astype(np.uint8))[1]
    limits = [max(LEAST_STRANGE, MARGIN * np.quantile(strange[rows], 0.99)) for rows in own]
    return (texts > 0).astype(np.uint8), np.array(limits)


def fit(vectors: np.ndarray, labels: list[str]) -> Model:
    """Kernel ridge regression, one language against the rest, on landmark texts."""
    languages = sorted(set(labels))
    if not languages:
        return Model([], np.zeros((FEATURES, 0), np.float32), np.zeros((0, FEATURES), np.uint8), np.zeros(0))
    # Only the landmarks are held as floats; the other texts are multiplied with them in blocks.
    lengths = np.sqrt(np.maximum(vectors.sum(axis=1, dtype=np.int64), 1)).astype(np.float32)[:, None]
    landmarks = vectors[::LANDMARK_STEP] / lengths[::LANDMARK_STEP]
    blocks = [slice(start, start + ROWS_AT_ONCE) for start in range(0, len(vectors), ROWS_AT_ONCE)]
    across = np.concatenate([(vectors[block] / lengths[block]) @ landmarks.T for block in blocks]).astype(float)
    among = across[::LANDMARK_STEP]
    targets = np.where(np.array(labels)[:, None] == np.array(languages)[None, :], 1.0, -1.0)
    system = across.T @ across + RIDGE * len(labels) * (among + 1e-6 * np.eye(len(among)))
    coefficients = np.linalg.lstsq(system, across.T @ targets, rcond=None)[0]
    return Model(languages, (landmarks.T @ coefficients).astype(np.float32), *learn_known(vectors, np.array(labels), languages))


def slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for start in range(0, len(column), ROWS_AT_ONCE):
        for row, data, offsets in text_slices(column.slice(start, ROWS_AT_ONCE)):
            yield start + row, data, offsets


def _packed_presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in slices(batch.column(1)):
            bits = [np.packbits(found).tobytes() for found in presence(data, offsets)]
            labels = batch.column(0).slice(row, len(bits))
            yield pa.RecordBatch.from_arrays([labels, pa.array(bits, pa.binary())], ["lang", "bits"])


def train(docs: DataFrame, folds: int = 5, held_out: int = 0) -> Model:
    """Learn from labelled rows of ``docs`` (doc_id, text, lang) outside the held-out fold.

    The sample is the first rows of each language in the order of a hash of
    doc_id; at most SAMPLE * MOST_LANGUAGES ids and presence vectors reach the
    driver.
    """
    labelled = docs.where(F.col("lang").isNotNull() & ~in_fold(F.col("doc_id"), folds, held_out))
    rows = labelled.select("doc_id", "lang", F.shiftrightunsigned(F.xxhash64("doc_id"), 11).alias("order"))
    counts = rows.groupBy("lang").agg(F.count("*").alias("rows")).orderBy(F.desc("rows"), "lang").limit(MOST_LANGUAGES)
    first = Window.partitionBy("lang").orderBy("order", "doc_id")
    chosen = (
        rows.join(F.broadcast(counts), "lang")
        # About twice as many rows as needed are ranked, however common the language is.
        .where(F.col("order") / 2.0**53 * F.col("rows") <= 2 * SAMPLE)
        .withColumn("place", F.row_number().over(first))
        .where(F.col("place") <= SAMPLE)
        .select("doc_id")
        .distinct()
    )
    sample = (
        labelled.join(F.broadcast(chosen), "doc_id")
        .select("lang", "text")
        .mapInArrow(_packed_presence, "lang string, bits binary")
        .collect()
    )
    sample = sorted((row for row in sample if any(row.bits)), key=lambda row: (bytes(row.bits), row.lang))
    bits = [np.frombuffer(bytes(row.bits), dtype=np.uint8) for row in sample]
    vectors = np.unpackbits(np.stack(bits), axis=1) if bits else np.zeros((0, FEATURES), np.uint8)
    return fit(vectors, [row.lang for row in sample])


def has_letter(data: np.ndarray, offsets: np.ndarray) -> list[bool]:
    """Whether each text has a letter of any alphabet."""
    latin = np.concatenate(([0], np.cumsum((data | 0x20) - np.uint8(ord("a")) < 26)))
    plain = latin[offsets[1:]] > latin[offsets[:-1]]
    return [
        bool(known) or any(map(str.isalpha, data[start:end].tobytes().decode("utf-8", "replace")))
        for known, start, end in zip(plain, offsets[:-1], offsets[1:])
    ]


def predict(model: Model, column: pa.Array) -> tuple[list[str], list[float]]:
    """Language and score of every text of a column."""
    names: list[str] = []
    scores: list[float] = []
    for _, data, offsets in slices(column):
        letters = has_letter(data, offsets)
        if not model.languages:
            names += [UNDETERMINED] * len(letters)
            scores += [0.0] * len(letters)
            continue
        found = presence(data, offsets).astype(np.float32)
        values = (found @ model.weights) / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))
        chance = np.clip((1 + values.max(axis=1).astype(float)) / 2, 0, 1)
        names += [model.languages[i] if ok else UNDETERMINED for i, ok in zip(values.argmax(axis=1), letters)]
        scores += [float(x) if ok else 0.0 for x, ok in zip(chance, letters)]
    return names, scores


def familiar(model: Model, column: pa.Array) -> list[bool]:
    """Whether each text has no more strange n-grams than texts of the learned languages."""
    kept: list[bool] = []
    for _, data, offsets in slices(column):
        found = presence(data, offsets)
        nearest, strange = strange_share(found, model.known)
        kept += (strange <= model.most_strange[nearest] + 1 / np.sqrt(np.maximum(found.sum(axis=1), 1))).tolist()
    return kept


def _predictor(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = predict(shared.value, batch.column(2))
            columns = [batch.column(0), batch.column(1), pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "lang_pred", "score"])

    return run


def identify_languages(spark: SparkSession, docs: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """Predicted language of every row of ``docs`` (``doc_id``, ``text``, ``lang``).

    Returns doc_id, held_out (the row's fold was kept out of the training),
    lang_pred and score (0 to 1). Only the text decides a prediction. A text
    that is null or has no letter is ``und`` with score 0, and so is every text
    when no row is labelled. Rows stay as they are, repeated or not; an empty
    table gives an empty result.
    """
    # A weight per n-gram and language: FEATURES * MOST_LANGUAGES numbers at most.
    shared = spark.sparkContext.broadcast(train(docs, folds, held_out))
    rows = docs.select(
        F.col("doc_id").cast("long"), in_fold(F.col("doc_id"), folds, held_out).alias("held_out"), F.col("text").cast("string")
    )
    return rows.mapInArrow(_predictor(shared), PREDICTIONS)


def in_known_language(spark: SparkSession, docs: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, lang) in one of the learned languages, with all columns.

    Texts that are null, have no letter or score below ``least_score`` go, and
    so do texts with far more n-grams that no learned language has than unseen
    texts of these languages show.
    Without any labelled row nothing can be learned, and only texts without a
    letter go.
    """
    model = train(docs)
    shared, text = spark.sparkContext.broadcast(model), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(text)
            if shared.value.languages:
                names, scores = predict(shared.value, column)
                known = familiar(shared.value, column)
                kept = [name != UNDETERMINED and score >= least_score and ok for name, score, ok in zip(names, scores, known)]
            else:
                kept = [ok for _, data, offsets in slices(column) for ok in has_letter(data, offsets)]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
