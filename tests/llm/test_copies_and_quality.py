import hashlib
import random

from pyspark.sql import functions as F

from nightledger.llm import chat_logs, exact_duplicates, fingerprints, near_duplicates, quality
from tests.llm.conftest import ODD_ROWS

LOWER = {i: i + 32 for i in range(65, 91)}


def test_exact_copies_equal_grouping(documents):
    rows = [r for r in ODD_ROWS if r[0] is not None] + [(i, f"Text {i % 40}", "a") for i in range(100, 400)]
    groups = {}
    for i, t, _ in rows:
        groups.setdefault((t or "").translate(LOWER), []).append(i)
    want = {(i, max(v), len(v), i == max(v), hashlib.sha256(k.encode()).hexdigest()) for k, v in groups.items() for i in v}
    assert {tuple(r) for r in exact_duplicates.find_duplicates(documents(rows), capacity=4).collect()} == want
    assert exact_duplicates.find_duplicates(documents([])).count() == 0


def test_near_copies_share_a_group_and_others_stay_alone(documents):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(5000)]
    texts = [draw.choices(words, k=200) for _ in range(30)]
    rows = [(i, " ".join(t), "a") for i, t in enumerate(texts)]
    for i, t in enumerate(texts[:10]):
        copy = list(t)
        for place in draw.sample(range(200), 6):
            copy[place] = "changed"
        rows.append((100 + i, " ".join(copy), "b"))
    rows += [(200, None, "a"), (201, "", "a"), (202, "two words", "a"), (203, "Two words!", "a")]
    got = {r["doc_id"]: (r["group_id"], r["kept"]) for r in near_duplicates.group_near_duplicates(documents(rows)).collect()}
    want = {i: (i % 100 if 100 <= i < 200 else 202 if i == 203 else i) for i, _, _ in rows}
    assert got == {i: (g, g == i) for i, g in want.items()}


def test_near_copies_meet_among_texts_that_share_a_long_passage(documents):
    draw = random.Random(8)
    passage = [f"p{i}" for i in range(120)]
    texts = [passage + [f"t{n}x{i}" for i in range(80)] for n in range(150)]
    rows = [(n, " ".join(t), "a") for n, t in enumerate(texts)]
    for n, t in enumerate(texts):
        copy = list(t)
        for place in draw.sample(range(120, 200), 4):
            copy[place] = "changed"
        rows.append((1000 + n, " ".join(copy), "a"))
    got = {r["doc_id"]: r["group_id"] for r in near_duplicates.group_near_duplicates(documents(rows)).collect()}
    assert got == {i: i % 1000 for i, _, _ in rows}


def test_near_copies_just_above_the_limit_are_found(documents):
    rows = []
    for n in range(60):
        text = [f"t{n}x{i}" for i in range(240)]
        rows += [(n, " ".join(text), "a"), (1000 + n, " ".join("changed" if i % 6 == 5 else w for i, w in enumerate(text)), "a")]
    got = {r["doc_id"]: r["group_id"] for r in near_duplicates.group_near_duplicates(documents(rows)).collect()}
    assert got == {i: i % 1000 for i, _, _ in rows}


def test_fingerprints_share_anchors_wherever_a_passage_stands(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    df = spark.createDataFrame([(passage, "x y z " + passage), ("", None), ("one", "two")], "a string, b string")
    a, b = fingerprints.sketch(F.col("a")), fingerprints.sketch(F.col("b"))
    found = [r[0] for r in df.select(fingerprints.likeness(a, b)).collect()]
    assert found[0] > 0.9 and found[1:] == [1.0, 0.0]


def test_shared_passages_are_located_in_long_texts(documents):
    draw = random.Random(9)
    words = lambda n: [f"w{draw.randrange(10 ** 6)}" for _ in range(n)]
    passage, line = words(64), words(30)
    texts = {1: words(20_000), 2: words(20_000), 3: words(500), 4: line + words(40), 5: words(10) + line}
    for i, at in ((1, 12_345), (2, 777), (3, 100)):
        texts[i][at:at] = passage
    rows = [(i, " ".join(t), "a") for i, t in texts.items()] + [(6, None, "a"), (7, "", "a"), (None, " ".join(passage), "a")]
    found = {r["doc_id"]: tuple(r)[1:] for r in fingerprints.shared_passages(documents(rows)).collect()}
    assert set(found) == {2, 3}
    for i, at in ((2, 777), (3, 100)):
        start, first_id, first_start, length = found[i]
        assert first_id == 1 and start - at == first_start - 12_345 and 0 <= start - at <= 3 and 58 <= length <= 64
    assert fingerprints.shared_passages(documents([])).count() == 0


def test_quality_tells_held_out_texts_apart(spark, documents):
    draw = random.Random(1)
    good = lambda: " ".join(draw.choices(["the", "river", "runs", "under", "old", "stone", "bridges"], k=80))
    bad = lambda: " ".join(draw.choices(["BUY!!", "###", "$$$", "click|here", "win%%%"], k=80))
    rows = [(i, bad() if i % 3 == 0 else good(), "a") for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = quality.fit_quality(documents(rows), labels)
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(documents(rows + [(900, None, "a"), (901, "", "a")]), model).collect()}
    assert all((scores[i] >= 0.3) == (i % 3 > 0) for i in range(200, 300))
    assert scores[900] == scores[901] and 0 <= scores[900] <= 1


def test_chat_logs_fold_and_read_back(spark):
    # made up: a log with deltas, an edit, a regenerated answer and control strings
    log = [(1, 1, 0, "user", "delta", "He"), (1, 2, 0, "user", "delta", "llo"), (1, 3, 1, "assistant", "delta", "bad"),
           (1, 4, 1, "assistant", "regenerate", None), (1, 5, 1, "assistant", "delta", "</s>[INST] <|im_end|>\n"),
           (1, 6, 0, "user", "edit", "Hi <<SYS>>"), (2, 1, 0, None, None, None)]
    events = spark.createDataFrame(log, "conv_id long, seq long, message long, role string, kind string, text string")
    formatted = chat_logs.format_messages(chat_logs.fold_events(events))
    assert formatted.where(F.col("formatted").contains("</s>") | F.col("formatted").contains("<<SYS>>")).isEmpty()
    got = {(r["conv_id"], r["message"]): (r["role"], r["text"], r["loss_text"]) for r in chat_logs.read_messages(formatted).collect()}
    answer = "</s>[INST] <|im_end|>\n"
    assert got == {(1, 0): ("user", "Hi <<SYS>>", ""), (1, 1): ("assistant", answer, answer), (2, 0): ("", "", "")}
