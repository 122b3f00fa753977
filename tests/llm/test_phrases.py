"""Frequent phrases against a plain count over all words."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from nightledger.llm.phrases import _distinct, collocations, parse_chunks


def pieces_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [re.findall(r"[^\x20\x09]+", piece) for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered)]


def plain(rows, least, top):
    out = []
    for lang in sorted({lang or "und" for lang, _ in rows}):
        counts = Counter()
        for other, text in rows:
            if (other or "und") == lang:
                for words in pieces_of(text):
                    counts.update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
        total = sum(c for p, c in counts.items() if len(p) == 1)
        found = {p: c for p, c in counts.items() if len(p) > 1 and c >= least}
        ranked = []
        for p, a in found.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in found.items()):
                continue
            score, _, left, right = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total, -score))
    return out


@pytest.fixture(scope="module")
def rows():
    """Made up: random words, a line that many texts repeat, one long run of a word, and odd characters."""
    rng = np.random.default_rng(5)
    words = ["a", "the", "New", "york", "of", "É", "漢字", "x\x1cy", "straße", "incomprehensibilities", "z\x00", "in-between"]
    glue = [" ", " ", " ", "  ", "\t", ", ", ".\n", "?!", "\r\n"]
    texts = ["".join(w + g for w, g in zip(rng.choice(words, 60), rng.choice(glue, 60))) for _ in range(120)]
    texts += ["All rights are reserved by the owner of this text. " + t for t in texts[:50]]
    texts += ["long " * 3000, "x" * 9000, "", None, " . , ", "END"]
    return [(("en", "de", None, "und")[i % 4], t) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("least", "top"), [(5, 2000), (30, 7)])
def test_equals_plain_count(spark, rows, least, top):
    table = spark.createDataFrame([(lang, t, 1, "clash") for lang, t in rows], "lang string, text string, times int, phrase string")
    found = [tuple(r) for r in collocations(table.repartition(5), least, top).collect()]
    assert sorted(found) == plain(rows, least, top)


def test_phrases_with_equal_hashes_are_told_apart():
    first, number = _distinct(np.array([1, 1, 2, 1], np.uint64), np.array([5, 6, 5, 5], np.uint64))
    assert len(first) == 3 and number[0] == number[3] != number[1]


def test_repeated_passages_share_their_chunks():
    rng = np.random.default_rng(1)
    passage = " ".join(f"w{i}" for i in rng.integers(0, 500, 300))
    chunks, owner = parse_chunks(pa.array([f"one two {passage} three", f"{passage}", f"other, words {passage}. four"]))
    own = [set(np.array(chunks.to_pylist(), object)[owner == i]) for i in range(3)]
    assert len(own[0] & own[1] & own[2]) >= 0.7 * len(own[1])


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
