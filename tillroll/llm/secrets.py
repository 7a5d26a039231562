"""Secret scanning with built-in Spark functions only.

Three patterns find keys by their form: assignments to telling names, cloud
access keys and long hexadecimal strings. Other credentials show by their
randomness: a window slides over every long string of key characters, and the
string is reported when the Shannon entropy within some window is as high as
only random characters of its class have it. The counts behind the entropy are
updated for the one character that enters and the one that leaves.

Spans are given in code points, the end exclusive.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Pattern(NamedTuple):
    kind: str
    regex: str
    group: int
    shortest: int  # of the group; shorter matches are dropped, but still consume their text
    hint: str  # found in every text that has a lasting match, and quick to look for


PATTERNS = (
    Pattern(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
        r"""(?i:word|passwd|secret|token|key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12}""",
    ),
    Pattern("access", r"AKIA[A-Z0-9]+", 0, 18, r"AKIA[A-Z0-9]{14}"),
    # Runs of hexadecimal digits are maximal, so short ones need not be matched first.
    Pattern("hex", r"[0-9a-f]{16,}+", 0, 16, r"[0-9a-f]{16}"),
)

KINDS = (*(p.kind for p in PATTERNS), "entropy")

WINDOW = 20
KEY_CHARACTERS = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_-="
CANDIDATE = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}+"

# Bits per character in some window from which a string of the class counts as random.
CLASSES = (
    (r"^[0-9a-fA-F]+$", 3.1),
    (r"^[0-9A-Z]+$", 3.6),
    (r"^[0-9a-z]+$", 3.6),
    (r"^.*$", 3.9),
)

# Random-looking strings that are no secrets: content digests, unique ids,
# placeholders of documentation, alphabets and counters.
IDENTIFIERS = (
    r"^sha(1|256|384|512)[-_=]",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
)
ALLOWED = (
    *IDENTIFIERS,
    r"(?i)example|placeholder|changeme|your[-_]?(key|token|secret)",
    r"(?i)abcdefghij|0123456789|1234567890|qwertyuiop",
)

# Names in paths consist of words and numbers of about three characters or more, with
# a few shorter ones. Random characters change between cases and digits more often.
PATH = r"/.*/.*/"
NAME_WORD = "[A-Z]?[a-z]+|[A-Z]+|[0-9]+"
NAME_WORD_LENGTH = 3
NAME_SLACK = 5

# Names outside paths consist of words and numbers of at least this many characters
# on average, separators included, with one number among them. Random strings
# change between letters and digits more often.
MEAN_WORD_LENGTH = 4.2

SPAN = "array<struct<start:int,place:int,end:int,found:string>>"


def match_spans(text: Column, regex: str, place: int) -> Column:
    """Leftmost matches of ``regex`` that do not overlap, with their positions.

    Splitting at the matches gives the stretches between them; adding up the
    lengths gives the positions.
    """
    pieces = F.arrays_zip(
        F.split(text, regex, -1).alias("gap"), F.regexp_extract_all(text, F.lit(regex), F.lit(0)).alias("found")
    )

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["found"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"), piece["found"].alias("found"))
        return F.struct(
            end.alias("at"),
            F.when(piece["found"].isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(span))).alias("spans"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.aggregate(pieces, start, step, lambda done: done["spans"])


def pattern_spans(text: Column, pattern: Pattern) -> Column:
    spans = match_spans(text, pattern.regex, KINDS.index(pattern.kind))

    def lasts(span: Column) -> Column:
        value = F.regexp_extract(span["found"], pattern.regex, pattern.group) if pattern.group else span["found"]
        return F.length(value) >= pattern.shortest

    lasting = F.filter(spans, lasts)
    return F.when(text.rlike(pattern.hint), lasting).otherwise(F.array().cast(SPAN))


def highest_entropy(value: Column) -> Column:
    """Bits per character of the most random window of a string of key characters.

    With n(c) the count of character c in the window of W characters, the
    entropy is log2(W) - sum(n(c) * log2(n(c))) / W. As the window moves, only
    two terms of the sum change: those of the character that enters and of the
    one that leaves.
    """
    terms = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 2)])
    characters = F.filter(F.split(value, ""), lambda c: c != "")
    codes = F.transform(characters, lambda c: F.instr(F.lit(KEY_CHARACTERS), c))
    shifted = F.slice(F.concat(F.array_repeat(F.lit(0), WINDOW), codes), F.lit(1), F.length(value))
    moves = F.arrays_zip(codes.alias("enters"), shifted.alias("leaves"))

    def step(state: Column, move: Column) -> Column:
        enters, leaves = move["enters"], move["leaves"]
        count = F.get(state["counts"], enters)
        total = state["total"] + F.get(terms, count + 1) - F.get(terms, count)
        left = F.get(state["counts"], leaves) + (enters == leaves).cast("int")
        total = F.when(leaves > 0, total + F.get(terms, left - 1) - F.get(terms, left)).otherwise(total)
        counts = F.transform(
            state["counts"], lambda n, code: n + (code == enters).cast("int") - ((code == leaves) & (leaves > 0)).cast("int")
        )
        seen = state["seen"] + 1
        bits = F.lit(math.log2(WINDOW)) - total / WINDOW
        best = F.when(seen >= WINDOW, F.greatest(state["best"], bits)).otherwise(state["best"])
        return F.struct(counts.alias("counts"), total.alias("total"), seen.alias("seen"), best.alias("best"))

    start = F.struct(
        F.array_repeat(F.lit(0), len(KEY_CHARACTERS) + 1).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(0).alias("seen"),
        F.lit(0.0).alias("best"),
    )
    return F.aggregate(moves, start, step, lambda state: state["best"])


def is_path(value: Column) -> Column:
    """Whether a string has at least three slashes and only names or identifiers between them.

    Slashes alone do not make a path, as base64 has them too.
    """

    def is_name(part: Column) -> Column:
        words = F.regexp_count(part, F.lit(NAME_WORD))
        return (words * NAME_WORD_LENGTH <= F.length(part) + NAME_SLACK) | part.rlike("|".join(IDENTIFIERS))

    return value.rlike(PATH) & F.forall(F.split(value, "/"), is_name)


def is_compound_name(value: Column) -> Column:
    """Whether a string is made of whole words and at most one number, like many file and class names."""
    words = F.regexp_count(value, F.lit(NAME_WORD))
    return (words * MEAN_WORD_LENGTH <= F.length(value)) & (F.regexp_count(value, F.lit("[0-9]+")) <= 1)


def looks_random(value: Column) -> Column:
    """Whether a string mixes letters and digits, is not allowed and has a window of high entropy."""
    enough = F.lit(CLASSES[-1][1])
    for regex, bits in reversed(CLASSES[:-1]):
        enough = F.when(value.rlike(regex), F.lit(bits)).otherwise(enough)
    allowed = is_path(value) | is_compound_name(value)
    for regex in ALLOWED:
        allowed = allowed | value.rlike(regex)
    return value.rlike("[0-9]") & value.rlike("[A-Za-z]") & ~allowed & (highest_entropy(value) >= enough)


def _apart(span: Column, others: Column) -> Column:
    return ~F.exists(others, lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(
            F.array_sort(spans), lambda s: F.concat_ws(":", F.get(kinds, s["place"]), s["start"].cast("string"), s["end"].cast("string"))
        ),
        ",",
    )


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every row of ``docs`` (``doc_id``, ``text``).

    Returns doc_id, the number of matches per pattern (n_assign, n_access,
    n_hex), n_entropy for the random strings that no pattern covers,
    base_sha256 (lowercase hex of the pattern matches as ``kind:start:end``,
    ordered by start and then kind, joined by commas) and spans (all of them,
    written likewise).

    A null text counts as empty. Rows stay as they are, repeated or not; other
    columns are ignored; an empty table gives an empty result.
    """
    text = F.col("text")
    found = docs.select("doc_id", F.coalesce(text.cast("string"), F.lit("")).alias("text")).select(
        "doc_id",
        *[pattern_spans(text, pattern).alias(pattern.kind) for pattern in PATTERNS],
        F.when(text.rlike(CANDIDATE), match_spans(text, CANDIDATE, len(PATTERNS)))
        .otherwise(F.array().cast(SPAN))
        .alias("candidates"),
    )
    based = found.withColumn("base", F.concat(*[F.col(p.kind) for p in PATTERNS]))
    checked = based.withColumn(
        "entropy", F.filter("candidates", lambda span: _apart(span, F.col("base")) & looks_random(span["found"]))
    )
    return checked.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.concat("base", "entropy")).alias("spans"),
    )
