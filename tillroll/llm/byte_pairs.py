"""Byte-level BPE as a finite-state transducer, and decoding as a stream.

A text is split into pre-tokens, and each is encoded on its own. Encoding merges
the adjacent pair of lowest rank until no pair is left to merge. Done literally,
that looks at the whole pre-token again after every merge. But a sequence of tokens
is the encoding of its bytes exactly if that holds for every two neighbours in it.
So the tokens are the states of a transducer: it enters a token's state by reading
its bytes, emits it, and can do so only from tokens that it may follow. Every string
has exactly one path. It is followed in one of two ways:

* A whole pre-token by trying the longest next token first. Where no token goes on,
  the last one is taken back. A position has one path to it at most, so it is given
  up once, and the time taken grows with the length of the pre-token.
* A stream byte by byte, with all paths at once. A state of this kind lists where the
  next token can start: the bytes read since then (the start of some token) and the
  tokens before them that are not yet certain. Tokens that all entries agree on are
  emitted, so a token waits for at most as many bytes as the longest has.

Token ids are stored packed, as unsigned 32-bit integers with the lowest byte first.
"""

from __future__ import annotations

import base64
import codecs
import gc
import re
import struct
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters whose class depends on the Unicode version that a library knows.
UNSETTLED = regex.compile(
    "[՘֋֌࢏౜೜₏₝-₟꟎-꟱꭬꭭\U00010000-\U0010ffff]"
)

# States, pairs of tokens and pre-tokens in a worker's caches, before these start afresh.
MOST_STATES = 50_000
MOST_PAIRS = 500_000
MOST_CACHED = 200_000
LONGEST_CACHED = 64

# Rows are returned when they hold about this many bytes.
BATCH_BYTES = 4 << 20
TOKENS_A_STEP = 1 << 16


# A place where the next token can start: the node of the trie that the bytes since
# then lead to, and the tokens before it that are not emitted yet.
Start = tuple[int, tuple[int, ...]]
ROOT = 0


class State:
    """The token emitted last, where the next one can start, and the states that follow."""

    __slots__ = ("last", "starts", "steps")

    def __init__(self, last: int, starts: tuple[Start, ...]):
        # The last start is the one that has read nothing.
        self.last, self.starts = last, starts
        self.steps: dict[int, tuple[State, tuple[int, ...]]] = {}


def trie(ranks: dict[bytes, int]) -> dict[int, tuple[int, int]]:
    """For node * 256 + byte: the next node, or ROOT if no token goes on, and the token that ends there, or -1."""
    nodes = {b"": ROOT}
    for token in ranks:
        for end in range(1, len(token)):
            nodes.setdefault(token[:end], len(nodes))
    reached = nodes.keys() | ranks.keys()
    return {nodes[read[:-1]] << 8 | read[-1]: (nodes.get(read, ROOT), ranks.get(read, -1)) for read in reached if read}


class Transducer:
    """Encodes byte strings by the ranks of a BPE vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.trie = ranks, trie(ranks)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.parts: dict[int, tuple[list, list] | None] = {}
        # For the first four bytes of tokens: the length of the longest that begins so.
        self.reach: dict[bytes, int] = {}
        for token in ranks:
            self.reach[token[:4]] = max(len(token), self.reach.get(token[:4], 3))
        self.begin = State(-1, ((ROOT, ()),))
        self.states: dict[tuple[int, tuple[Start, ...]], State] = {}
        # Per token, or -1 at the start: whether another one can follow it.
        self.followers: defaultdict[int, dict[int, bool]] = defaultdict(dict)
        self.pairs = 0

    def edges(self, token: int) -> tuple[list, list] | None:
        """What stands at a token's left and right edge while it is merged, each with the rank that ends it.

        The token itself comes last and is not ended. None if its bytes merge into something else.
        """
        if token not in self.parts:
            data = self.tokens[token]
            pieces = [data[i : i + 1] for i in range(len(data))]
            left, right = [], []
            while len(pieces) > 1:
                rank, at = min((self.ranks.get(a + b, len(self.tokens) + 256), i) for i, (a, b) in enumerate(zip(pieces, pieces[1:])))
                if rank > token:
                    break
                if at == 0:
                    left.append((pieces[0], rank))
                if at == len(pieces) - 2:
                    right.append((pieces[-1], rank))
                pieces[at : at + 2] = [pieces[at] + pieces[at + 1]]
            never = float("inf")
            self.parts[token] = ([*left, (data, never)], [*right, (data, never)]) if len(pieces) == 1 else None
        return self.parts[token]

    def can_follow(self, last: int, token: int) -> bool:
        """Whether the two tokens stay apart and whole when they are neighbours; ``last`` is -1 for none.

        They merge if a pair of their edges does so before either edge is merged
        into its own token. Of equal ranks, the left one is merged first.
        """
        known = self.followers[last].get(token)
        if known is None:
            if self.pairs >= MOST_PAIRS:
                self.followers.clear()
                self.pairs = 0
            known = self.followers[last][token] = self._stay_apart(last, token)
            self.pairs += 1
        return known

    def _stay_apart(self, last: int, token: int) -> bool:
        after = self.edges(token)
        if after is None or last < 0:
            return after is not None
        for a, a_ends in self.edges(last)[1]:
            for b, b_ends in after[0]:
                rank = self.ranks.get(a + b)
                if rank is not None and rank < a_ends and rank <= b_ends:
                    return False
        return True

    def step(self, state: State, byte: int) -> tuple[State, tuple[int, ...]]:
        """The next state and the tokens that are certain now."""
        starts, whole = [], None
        for node, waiting in state.starts:
            following = self.trie.get(node << 8 | byte)
            if following is None:
                continue
            node, token = following
            # Exactly one token ends here, as every string has one encoding.
            if whole is None and token >= 0 and self.can_follow(waiting[-1] if waiting else state.last, token):
                whole = (*waiting, token)
            if node:
                starts.append((node, waiting))
        starts.append((ROOT, whole))
        all_waiting = [waiting for _, waiting in starts]
        least, most = min(all_waiting), max(all_waiting)
        common = 0
        while common < len(least) and least[common] == most[common]:
            common += 1
        certain, last = least[:common], state.last
        if common:
            last = certain[-1]
            starts = [(node, waiting[common:]) for node, waiting in starts]
        key = (last, tuple(starts))
        following = self.states.get(key)
        if following is None:
            if len(self.states) >= MOST_STATES:
                self.states.clear()
                self.begin.steps.clear()
            following = self.states[key] = State(*key)
        state.steps[byte] = following, certain
        return following, certain

    def encode(self, data: bytes) -> list[int]:
        """The tokens of a whole pre-token."""
        ranks, reach = self.ranks, self.reach
        if data in ranks:
            return [ranks[data]]
        found, starts, given_up = [], [], set()
        at, last, size = 0, -1, len(data)
        end = min(size, reach.get(data[:4], 3))
        while at < size:
            known = self.followers[last]
            while end > at:
                token = ranks.get(data[at:end])
                if token is not None and end not in given_up:
                    fits = known.get(token)
                    if self.can_follow(last, token) if fits is None else fits:
                        break
                end -= 1
            if end > at:
                found.append(token)
                starts.append(at)
                at, last = end, token
                end = min(size, at + reach.get(data[at : at + 4], 3))
            else:
                given_up.add(at)
                end, at = at - 1, starts.pop()
                found.pop()
                last = found[-1] if found else -1
        return found


def characters(kind: str) -> str:
    """The characters of a class such as ``\\p{L}``, up to U+FFFF, as ranges within brackets."""
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    return "".join(rf"\u{ord(run[0]):04x}-\u{ord(run[-1]):04x}" for run in regex.findall(f"{kind}+", everything))


def settled_pattern() -> re.Pattern[str]:
    """``PATTERN`` for Python's own ``re``, which is faster but does not know these classes."""
    letter, number, space = map(characters, (r"\p{L}", r"\p{N}", r"\s"))
    return re.compile(
        rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+"
    )


class Splitter:
    """Splits texts into pre-tokens as the tiktoken library does.

    The class of an unsettled character is asked of the library: a letter forms one
    pre-token with a letter before it, a number with a number. For splitting,
    such characters are read as a settled one of their class.
    """

    def __init__(self):
        self.find, self.find_settled = regex.compile(PATTERN), settled_pattern()
        self.read_as: dict[int, str] = {}

    def learn(self, characters: set[str]) -> None:
        pairs = [(like + c).encode() for c in characters for like in "a1"]
        ranks = {bytes((i,)): i for i in range(256)} | {pair: 256 + i for i, pair in enumerate(pairs)}
        library = tiktoken.Encoding("classes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        for c in characters:
            together = [like for like in "a1" if len(library.encode_ordinary(like + c)) == 1]
            self.read_as[ord(c)] = together[0] if together else "+"

    def split(self, text: str) -> list[str]:
        if text.isascii() or not (unsettled := set(UNSETTLED.findall(text))):
            return self.find_settled.findall(text)
        if new := {c for c in unsettled if ord(c) not in self.read_as}:
            self.learn(new)
        return [text[m.start() : m.end()] for m in self.find.finditer(text.translate(self.read_as))]


class Encoder(dict):
    """Packed ids of pre-tokens; encodes and remembers what is missing."""

    def __init__(self, ranks: dict[bytes, int]):
        self.transducer, self.splitter = Transducer(ranks), Splitter()

    def __missing__(self, piece: str) -> bytes:
        ids = self.transducer.encode(piece.encode())
        ids = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= LONGEST_CACHED:
            if len(self) >= MOST_CACHED:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.splitter.split(text)))


def decoded_pieces(ids: bytes, tokens: dict[int, bytes]) -> Iterator[str]:
    """The text of packed ids, piece by piece.

    A token can end inside a character. The UTF-8 decoder keeps such bytes until the
    next piece completes them; bytes that never form a character become U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    numbers = np.frombuffer(ids, dtype="<u4")
    for first in range(0, len(numbers), TOKENS_A_STEP):
        yield decoder.decode(b"".join(map(tokens.__getitem__, numbers[first : first + TOKENS_A_STEP].tolist())))
    yield decoder.decode(b"", final=True)


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Ranks in the tiktoken format: a token in base64 and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


@lru_cache(maxsize=1)
def _tokens(lines: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(lines).items()}


@lru_cache(maxsize=1)
def _encoder(lines: bytes) -> Encoder:
    # The many small, long-lived objects make Python look for garbage far too often.
    gc.set_threshold(100_000, 20, 100)
    return Encoder(read_ranks(lines))


def _converter(converter: Callable[[], Callable[[object], object]], kind: pa.DataType, name: str):
    """Replaces the last column of Arrow batches by ``name``, in batches of bounded size.

    Every task gets the function that converts a value from ``converter``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = converter()
        for batch in batches:
            first, size, values = 0, 0, []
            for row, value in enumerate(batch.column(batch.num_columns - 1), 1):
                values.append(convert(value.as_py()))
                size += len(values[-1])
                if size >= BATCH_BYTES or row == batch.num_rows:
                    kept = batch.slice(first, len(values))
                    yield pa.RecordBatch.from_arrays([*kept.columns[:-1], pa.array(values, kind)], [*kept.schema.names[:-1], name])
                    first, size, values = row, 0, []

    return run


def encode_texts(spark: SparkSession, docs: DataFrame, ranks_file: str) -> DataFrame:
    """Token ids of every row of ``docs`` (``doc_id``, ``text``): doc_id, n_tokens and packed ``ids``.

    They equal those of the tiktoken library with the ranks in ``ranks_file``
    and without special tokens. The driver reads the file and sends it along, so
    executors need no copy.

    A null text counts as empty and has no tokens. Rows stay as they are,
    repeated or not; other columns are ignored; an empty table gives an empty
    result.
    """
    # Bounded by the vocabulary: about a megabyte.
    shared = spark.sparkContext.broadcast(Path(ranks_file).read_bytes())

    def converter() -> Callable[[str | None], bytes]:
        encoder = _encoder(shared.value)
        return lambda text: encoder.encode(text or "")

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(_converter(converter, pa.binary(), "ids"), "doc_id long, ids binary").select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


def decode_texts(spark: SparkSession, encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` with the ``text`` of its packed ``ids`` in their place; null ids count as none."""
    shared = spark.sparkContext.broadcast(Path(ranks_file).read_bytes())

    def converter() -> Callable[[bytes | None], str]:
        tokens = _tokens(shared.value)
        return lambda ids: "".join(decoded_pieces(ids or b"", tokens))

    rows = encoded.select(*[F.col(name) for name in encoded.columns if name != "ids"], "ids")
    kept = StructType([field for field in rows.schema.fields if field.name != "ids"]).add("text", "string")
    return rows.mapInArrow(_converter(converter, pa.string(), "text"), kept)
