import re

from nightledger.llm import mixing
from tests.llm.conftest import ODD_ROWS


def filled(sizes, weights=(5, 2, 1)):
    """Targets by repeated sharing: fix the sources above their limit, share the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    fixed, left = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in fixed]
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] > 3 * sizes[s]]
        if not over:
            return fixed | share
        for s in over:
            fixed[s] = 3 * sizes[s]
            left -= fixed[s]


def test_sources_meet_their_targets(documents):
    rows = [(i, "w " * (1 + i * 7 % 40), "abcdefg"[min(6, i % 23)] if i % 50 else None) for i in range(1500)] + ODD_ROWS
    got = mixing.mix_sources(documents(rows)).collect()
    assert len(got) == len(rows)
    sizes, taken, targets = {}, {}, {}
    texts = {(i, len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for i, t, _ in rows}
    for r in got:
        assert (r["doc_id"], r["size"]) in texts and 0 <= r["taken"] <= 3 * r["size"]
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        targets[r["source"]] = r["target"]
    want = filled(sizes)
    for s in sizes:
        assert abs(targets[s] - want[s]) < 1e-6 * max(1, want[s]) and abs(taken[s] - targets[s]) <= 1
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(documents(rows[::-1])).collect()))


def test_mixed_documents_hold_the_words_taken(documents):
    docs = documents([(100 + i, f" a{i}\n b  c " * (i % 9), "xyz"[i % 3]) for i in range(200)] + ODD_ROWS)
    plan = {(r["doc_id"], r["size"]): r["taken"] for r in mixing.mix_sources(docs).collect()}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = {}
    for r in mixed.collect():
        words[r["doc_id"]] = words.get(r["doc_id"], 0) + len(re.findall(r"[^\x20\x09-\x0D]+", r["text"]))
    assert words == {i: n for (i, _), n in plan.items() if n}
    assert mixing.mixed_documents(documents([])).count() == 0


def test_repeated_rows_each_have_their_share(spark):
    """Made up: repeated rows, and columns named like those that the mix adds."""
    rows = [(1, "one two three", "a", 0, 0, 0)] * 4 + [(2, "four five", "b", 1, 1, 1)] * 3 + [(None, "six", "b", 2, 2, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy int, row_number int, file_path int")
    mixed = mixing.mixed_documents(docs)
    words = sum(len(r["text"].split()) for r in mixed.collect())
    assert words == sum(r["taken"] for r in mixing.mix_sources(docs).collect()) and mixed.columns == docs.columns
