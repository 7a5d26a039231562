"""Tokens, spelling variants and phrases against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from tillroll.llm import byte_pairs, phrases, spelling

RANKS = Path(os.environ.get("TOKENIZER_DIR", ".")) / "byte_bpe_multi_50k.tiktoken"
needs_ranks = pytest.mark.skipif(not RANKS.exists(), reason="no tokenizer files")

# Made-up texts: odd white space, emoji, characters of recent Unicode versions, repeats, junk.
TEXTS = [
    None,
    "",
    " ",
    "Don't stop,  it's 12,345.67!\n\n\tOK ",
    "Größe café 我们的 привет ١٢٣ 🎉🎉 👩‍👩‍👧",
    "\U00010940\U00010941 a\U000107bb1\U00010d4a ʰ՘x",
    "ab" * 5000 + "a" * 1001,
    "é" * 40 + "​﻿ 　 x",
]


@needs_ranks
def test_token_ids_equal_the_library(spark):
    ranks = byte_pairs.read_ranks(RANKS.read_bytes())
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(7)
    tokens = list(ranks)
    texts = TEXTS + [b"".join(rng.choices(tokens, k=rng.randint(2, 9))).decode("utf-8", "ignore") for _ in range(3000)]
    texts += ["".join(rng.choices("aehnrst'ß1 我🎉", k=rng.randint(2, 40))) for _ in range(2000)]
    docs = spark.createDataFrame([(i % 4000, text, "other") for i, text in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = byte_pairs.encode_texts(spark, docs, str(RANKS))
    got = Counter((r.doc_id, r.n_tokens, bytes(r.ids)) for r in encoded.collect())
    expected = [(i % 4000, library.encode_ordinary(text or "")) for i, text in enumerate(texts)]
    assert got == Counter((i, len(ids), np.array(ids, dtype="<u4").tobytes()) for i, ids in expected)

    decoded = byte_pairs.decode_texts(spark, encoded, str(RANKS))
    assert decoded.columns == ["doc_id", "n_tokens", "text"]
    assert Counter((r.doc_id, r.text) for r in decoded.collect()) == Counter((i % 4000, text or "") for i, text in enumerate(texts))
    assert byte_pairs.encode_texts(spark, docs.limit(0), str(RANKS)).count() == 0


@needs_ranks
def test_tokens_are_emitted_after_a_bounded_number_of_bytes():
    transducer = byte_pairs.Transducer(byte_pairs.read_ranks(RANKS.read_bytes()))
    longest = max(map(len, transducer.ranks))
    state, emitted = transducer.begin, 0
    for read, byte in enumerate(b"unbelievablecharacteristics" * 50, 1):
        state, certain = transducer.step(state, byte)
        emitted += sum(len(transducer.tokens[token]) for token in certain)
        assert read - emitted <= 2 * longest


@needs_ranks
def test_new_words_leave_no_states_behind():
    transducer, stream = (byte_pairs.Transducer(byte_pairs.read_ranks(RANKS.read_bytes())) for _ in range(2))
    rng = random.Random(5)
    for _ in range(500):
        word = "".join(rng.choices(["th", "er", "on", "é", "ing", "a", "x"], k=rng.randint(1, 9))).encode()
        tokens = transducer.encode(word)
        assert not transducer.states
        # Read as a stream, the word gives the same tokens.
        state, emitted = stream.begin, []
        for byte in word:
            state, certain = stream.step(state, byte)
            emitted += certain
        assert [*emitted, *state.starts[-1][1]] == tokens


def test_splitting_equals_the_pattern():
    splitter, pattern = byte_pairs.Splitter(), byte_pairs.regex.compile(byte_pairs.PATTERN)
    characters = [chr(i) for i in range(0x10000) if not 0xD800 <= i < 0xE000 and not byte_pairs.UNSETTLED.match(chr(i))]
    rng = random.Random(2)
    for text in ["".join(characters), *("".join(rng.choices([*"  \n\x1c\x85ab'st1é", *rng.choices(characters, k=9)], k=50)) for _ in range(2000))]:
        assert splitter.split(text) == pattern.findall(text)


def test_decoding_keeps_characters_that_tokens_cut(monkeypatch):
    monkeypatch.setattr(byte_pairs, "TOKENS_A_STEP", 1)
    tokens = {i: bytes((i,)) for i in range(256)}
    ids = np.array([*"aé🎉".encode(), 0xE6, 0x88], dtype="<u4").tobytes()
    pieces = list(byte_pairs.decoded_pieces(ids, tokens))
    assert pieces == ["a", "", "é", "", "", "", "🎉", "", "", "�"]


def one_edit_apart(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def test_spelling_forms_equal_all_pairs(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("abeé", k=rng.randint(4, 8))) for _ in range(500)} | {"aaaaaaaaaaaaaaaaaaaaaaaa", "aaaaaaaaaaaaaaaaaaaaaaa"}
    counts = {word: rng.randint(1, 60) for word in sorted(words)}
    text = [word for word, n in counts.items() for _ in range(n)]
    rng.shuffle(text)
    rows = [(1, None), (1, ""), (2, "12 abba!"), *[(3, " ".join(text[i : i + 100]).upper().replace("É", "é")) for i in range(0, len(text), 100)]]
    counts["abba"] = counts.get("abba", 0) + 1

    listed = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in listed if one_edit_apart(word, other)] for word in listed}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-listed[other], other), default=None)
        forms[word] = best if best and listed[best] >= 2 * listed[word] else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    expected = {(w, forms[w], root(w), n, len(near[w]), listed.get(forms[w])) for w, n in listed.items()}
    docs = spark.createDataFrame(rows, "word long, text string")
    result = spelling.spelling_forms(spark, docs)
    assert result.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in result.collect()} == expected
    assert any(root(w) != forms[w] for w in listed if forms[w])
    assert spelling.spelling_forms(spark, docs.limit(0)).count() == 0


def all_collocations(rows, fewest, most):
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        counted = counts.setdefault(lang or "und", Counter())
        for piece in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = [word for word in re.split(rb"[ \t]+", piece) if word]
            counted.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    result = set()
    for lang, counted in counts.items():
        frequent = {p: a for p, a in counted.items() if len(p) > 1 and a >= fewest}
        inside = {part for p, a in frequent.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * counted[part]}
        ranked = []
        for p in frequent.keys() - inside:
            a = frequent[p]
            score, k = min((1_000_000 * a * a // (counted[p[:k]] * counted[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, b" ".join(p), counted[p[:k]], counted[p[k:]]))
        n = sum(f for p, f in counted.items() if len(p) == 1)
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:most], 1):
            result.add((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return result


@pytest.mark.parametrize("entries", [200_000, 50])
def test_collocations_equal_direct_counts(spark, monkeypatch, entries):
    monkeypatch.setattr(phrases.Counts.handed_on, "__defaults__", (entries,))
    rng = random.Random(5)
    passage = "New York City is far away from here, said\tthe  old man. New York"
    rows = [(None, None), ("en", ""), ("en", " \t\n.,;"), (None, "Ab ab. ab"), ("de", "ha " * 3000), ("en", "no trigger"), ("und", "ab ab")]
    for i in range(300):
        words = rng.choices(["a", "b", "É", "é", "x y", "d", "Cc"], k=rng.randint(0, 40))
        text = "".join(word + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\r\n", "."]) for word in words)
        rows.append((rng.choice(["en", "en", "fr", None]), text + (passage if i % 3 == 0 else "")))
    docs = spark.createDataFrame([(1, *row, "x") for row in rows], "doc_id long, lang string, text string, phrase string")
    result = phrases.collocations(spark, docs, fewest=5, most=25)
    assert result.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = all_collocations(rows, 5, 25)
    assert {tuple(r) for r in result.collect()} == expected and len(expected) > 60
    assert phrases.collocations(spark, docs.limit(0)).count() == 0


def test_equal_passages_share_their_chunks():
    rng = random.Random(1)
    passage = " ".join(hashlib.md5(bytes((i,))).hexdigest()[:5] for i in range(200))
    found = []
    for _ in range(2):
        text = " ".join(str(rng.random()) for _ in range(5)) + " " + passage
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        found.append({chunk for _, chunk in phrases.chunks(data, np.array([0, len(data)]))})
    assert len(found[0] & found[1]) >= 0.8 * len(found[0]) > 10
