"""Toxicity scores from a weighted finite-state grammar of abusive clauses.

A clause is read as a string of symbols: insult, threat, target, negation,
reported speech. One small transducer follows each of these; composed, they
give a clause its weight. "You are an idiot" weighs more than the bare word,
"nobody is an idiot" and "he was called an idiot" weigh less. A document's
clauses, not its words, are then turned into a probability.

Which words are insults is learned from labelled documents, by whole words and
by word beginnings, so inflected and compounded forms are found as well.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.shared import LETTER, fold_case, in_fold, mix, text_slices, word_spans

INSULT, THREAT, TARGET, NEGATION, REPORT = "insult", "threat", "target", "negation", "report"

# Function words of the grammar in English, German, French and Spanish.
GRAMMAR_WORDS = {
    THREAT: "kill hurt destroy beat töten schlagen tuer frapper matar golpear",
    TARGET: "you your he she they him her them du dich ihr er sie tu toi vous il elle ils tú te usted él ella ellos",
    NEGATION: "not no never nobody nicht kein keine nie niemand ne pas jamais personne nunca nadie",
    REPORT: "said says wrote called quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}

# Insults that are known before any document is read.
KNOWN_INSULTS = (
    "idiot moron loser scum stupid pathetic worthless disgusting trash clown "
    "trottel dumm abschaum crétin imbécile ordure idiota imbécil estúpido"
)

# A word is looked up whole (its first eight bytes) and by these beginnings.
STEMS = (4, 5, 6)
WHOLE = 8

# The model is fitted on at most this many labelled documents of either label.
SAMPLE = 3_000
MOST_INSULTS = 20_000

# A word is counted once for each different word before it, so that copies of one
# text do not make its words look typical, and a beginning once for each different
# word that has it. An insult is at least exp(3.5) times as
# common in toxic documents, and has its count there by chance with a probability
# of exp(-14) at most.
LEAST_LOG_ODDS = 3.5
LEAST_SURPRISE = 14.0

SCORES = "doc_id long, held_out boolean, score double"


class Transducer(NamedTuple):
    """States with moves on symbols (others stay put) and a weight for ending in each."""

    start: object
    moves: dict[tuple[object, str], object]
    weights: dict[object, float]


ABUSE = Transducer("none", {("none", INSULT): "insult", ("none", THREAT): "threat", ("threat", INSULT): "both", ("insult", THREAT): "both"}, {"none": 0.0, "insult": 1.0, "threat": 0.0, "both": 1.5})

AIM = Transducer("nobody", {("nobody", TARGET): "someone"}, {"nobody": 0.8, "someone": 1.0})
DENIAL = Transducer("open", {("open", NEGATION): "denied", ("open", INSULT): "said"}, {"open": 1.0, "said": 1.0, "denied": 0.6})
SPEECH = Transducer("own", {("own", REPORT): "reported", ("own", INSULT): "said"}, {"own": 1.0, "said": 1.0, "reported": 0.7})


def compose(left: Transducer, right: Transducer) -> Transducer:
    """Both transducers reading the same clause; the weights multiply."""
    symbols = {symbol for _, symbol in [*left.moves, *right.moves]}
    pairs = list(product(left.weights, right.weights))
    moves = {
        ((a, b), symbol): (left.moves.get((a, symbol), a), right.moves.get((b, symbol), b))
        for (a, b), symbol in product(pairs, symbols)
    }
    return Transducer((left.start, right.start), moves, {(a, b): left.weights[a] * right.weights[b] for a, b in pairs})


GRAMMAR = compose(compose(ABUSE, AIM), compose(DENIAL, SPEECH))

# A threat counts without an insult if it is aimed at someone: "I will kill you".
MENACE = Transducer("none", {("none", THREAT): "threat", ("threat", TARGET): "aimed"}, {"none": 0.0, "threat": 0.0, "aimed": 1.0})
THREATS = compose(MENACE, compose(DENIAL, SPEECH))


def clause_weight(symbols: list[str], grammar: Transducer = GRAMMAR) -> float:
    state = grammar.start
    for symbol in symbols:
        state = grammar.moves.get((state, symbol), state)
    return grammar.weights[state]


class Words(NamedTuple):
    """The words (runs of letters) of a slice of texts."""

    starts: np.ndarray
    lengths: np.ndarray
    packed: np.ndarray  # the first eight bytes of each, zero where it is shorter


def read_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    folded = fold_case(data)
    starts, ends = word_spans(folded, offsets, LETTER)
    lengths = ends - starts
    padded = np.concatenate((folded, np.zeros(WHOLE, np.uint8)))
    packed = np.zeros(len(starts), dtype=np.uint64)
    for place in range(WHOLE):
        packed |= np.where(lengths > place, padded[starts + place], 0).astype(np.uint64) << np.uint64(8 * place)
    return Words(starts, lengths, packed)


def word_keys(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For the whole word and each beginning: the words that have it, and its hash."""
    yield np.arange(len(words.packed)), mix(words.packed)
    for length in STEMS:
        long_enough = np.flatnonzero(words.lengths > length)
        kept = words.packed[long_enough] & np.uint64((1 << (8 * length)) - 1)
        yield long_enough, mix(kept ^ np.uint64(length << 56))


class Lexicon:
    """Symbols by word hash; a small table of the hashes' last bits rules out most words."""

    def __init__(self, insults: list[int]):
        symbols = {}
        for symbol, listed in [*GRAMMAR_WORDS.items(), (INSULT, KNOWN_INSULTS)]:
            data = np.frombuffer(listed.encode(), dtype=np.uint8)
            symbols |= dict.fromkeys(mix(read_words(data, np.array([0, len(data)])).packed).tolist(), symbol)
        self.symbols = symbols | dict.fromkeys(insults, INSULT)
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[np.array(list(self.symbols), dtype=np.uint64) & np.uint64((1 << 20) - 1)] = True

    def find(self, words: Words) -> dict[int, str]:
        """Symbol by word index; an insult outranks other readings of a word."""
        found: dict[int, str] = {}
        for index, keys in word_keys(words):
            hits = np.flatnonzero(self.maybe[keys & np.uint64((1 << 20) - 1)])
            for word, key in zip(index[hits].tolist(), keys[hits].tolist()):
                symbol = self.symbols.get(key)
                if symbol and found.get(word) != INSULT:
                    found[word] = symbol
        return found


CLAUSE_END = np.zeros(256, dtype=bool)
CLAUSE_END[[ord(c) for c in ".!?;\n"]] = True


def clause_features(column: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Per text: weight of its strongest abusive clause, log(1 + the sum of all), and weight of its strongest threat."""
    features = np.zeros((len(column), 3))
    for row, data, offsets in text_slices(column):
        if not len(data):
            continue
        words = read_words(data, offsets)
        found = lexicon.find(words)
        if not {INSULT, THREAT} & set(found.values()):
            continue
        order = np.array(sorted(found))
        places = words.starts[order]
        rows = np.searchsorted(offsets, places, side="right") - 1
        clauses = np.searchsorted(np.flatnonzero(CLAUSE_END[data]), places)
        read: dict[tuple[int, int], list[str]] = {}
        for word, text, clause in zip(order.tolist(), rows.tolist(), clauses.tolist()):
            read.setdefault((text, clause), []).append(found[word])
        for (text, _), symbols in read.items():
            weight = clause_weight(symbols)
            strongest, total, threat = features[row + text]
            features[row + text] = max(strongest, weight), total + weight, max(threat, clause_weight(symbols, THREATS))
    features[:, 1] = np.log1p(features[:, 1])
    return features


def _keys_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word hashes of labelled texts, each with the hash of a neighbour.

    That is the word before for a whole word, and the whole word for a beginning.
    """
    for batch in batches:
        for row, data, offsets in text_slices(batch.column(1)):
            if not len(data):
                continue
            words = read_words(data, offsets)
            toxic = batch.column(0).slice(row, len(offsets) - 1).to_numpy(zero_copy_only=False)
            toxic = np.repeat(toxic, np.diff(np.searchsorted(words.starts, offsets)))
            whole = mix(words.packed)
            neighbour = np.concatenate((np.zeros(1, np.uint64), whole[:-1]))
            for index, keys in word_keys(words):
                columns = [toxic[index].astype(np.int32), keys.view(np.int64), neighbour[index].view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["toxic", "key", "neighbour"])
                neighbour = whole


class Model(NamedTuple):
    insults: list[int]
    bias: float
    slopes: np.ndarray


def fit_scores(features: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> tuple[float, np.ndarray]:
    """Logistic regression by Newton's method, lightly regularised; a row stands for ``counts`` documents."""
    design = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        pull = np.diag([1e-3] + [1e-2] * features.shape[1])
        slope = design.T @ (counts * (chance - labels)) + pull @ weights
        curve = (design * (counts * chance * (1 - chance))[:, None]).T @ design + pull
        weights -= np.linalg.solve(curve, slope)
    return float(weights[0]), weights[1:]


def train(docs: DataFrame, labels: DataFrame, folds: int, held_out: int) -> Model:
    """Learn insults and the score's scale from labelled documents outside the held-out fold.

    At most SAMPLE documents of either label are read, in the order of a hash
    of doc_id. Each stands for as many as were left out beside it, so that a
    score means the same however large the table is. The driver gets at most
    MOST_INSULTS hashes and three numbers for each sampled document.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~in_fold(F.col("doc_id"), folds, held_out))
    known = known.select("doc_id", F.col("toxic").cast("int"))
    labelled = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    chosen = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for kind in (0, 1)]
    # Two times SAMPLE rows of two numbers are broadcast.
    chosen = F.broadcast(chosen[0].union(chosen[1]).dropDuplicates(["doc_id"]))
    sample = docs.join(chosen, "doc_id").select("toxic", "text").persist()
    sizes = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    surprise = F.col("in_toxic") * math.log((clean + toxic + 1) / (toxic + 1))
    odds = F.log((F.col("in_toxic") + 0.5) / (toxic + 1)) - F.log((F.col("in_clean") + 0.5) / (clean + 1))
    insults = (
        sample.mapInArrow(_keys_of_texts, "toxic int, key long, neighbour long")
        .distinct()
        .groupBy("key")
        .agg(F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_clean"))
        .where((surprise >= LEAST_SURPRISE) & (odds >= LEAST_LOG_ODDS))
        .orderBy(F.desc("in_toxic"), "key")
        .limit(MOST_INSULTS)
        .collect()
    )
    insults = [row.key & (1 << 64) - 1 for row in insults]
    lexicon = Lexicon(insults)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = clause_features(batch.column(1), lexicon)
            columns = [batch.column(0), *(pa.array(feature) for feature in found.T.copy())]
            yield pa.RecordBatch.from_arrays(columns, ["toxic", "strongest", "total", "threat"])

    rows = sample.mapInArrow(features, "toxic int, strongest double, total double, threat double").collect()
    sample.unpersist()
    rows = np.array(sorted(map(tuple, rows)), dtype=float).reshape(-1, 4)
    stands_for = np.array([max(1.0, labelled.get(kind, 0) / SAMPLE) for kind in (0, 1)])
    return Model(insults, *fit_scores(rows[:, 1:], rows[:, 0], stands_for[rows[:, 0].astype(int)]))


def _scorer(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: Model = shared.value
        lexicon = Lexicon(model.insults)
        for batch in batches:
            logits = model.bias + clause_features(batch.column(2), lexicon) @ model.slopes
            scores = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores)], ["doc_id", "held_out", "score"])

    return run


def toxicity_scores(
    spark: SparkSession, docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1, threshold: float = 0.7
) -> DataFrame:
    """Chance that each row of ``docs`` (``doc_id``, ``text``) is toxic.

    ``labels`` (``doc_id``, ``toxic`` 0 or 1) is read only where doc_id is not
    in the held-out fold; other labels are ignored. Returns doc_id, held_out,
    score (0 to 1) and predicted (1 from ``threshold`` on). Null and empty texts
    score as texts without any abusive clause; without labels every score is
    0.5. Rows stay as they are, repeated or not, and an empty table gives an
    empty result.
    """
    shared = spark.sparkContext.broadcast(train(docs.select("doc_id", "text"), labels, folds, held_out))
    rows = docs.select(
        F.col("doc_id").cast("long"), in_fold(F.col("doc_id"), folds, held_out).alias("held_out"), F.col("text").cast("string")
    )
    return rows.mapInArrow(_scorer(shared), SCORES).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
