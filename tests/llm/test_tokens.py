import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from nightledger.llm import packing, token_counts, token_files
from nightledger.llm.tokenizing import ChunkEncoder, read_spec
from tests.llm.conftest import ODD_ROWS

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def whole_ids(name, texts):
    from tokenizers import Tokenizer
    return [x.ids for x in Tokenizer.from_file(path(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_chunks_give_the_ids_of_whole_texts(name):
    parts = ["a", "B", "'s", "'S", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "é", "́", "İ", "Σ", "12", "!", "漢", " the",
             "<|endoftext|>", "<|startoftext|>", "\r\n", "\x00", "don't", ",", ".", "b.", "—,", "é,", "1.5"]
    draw = random.Random(5)
    texts = ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(8000)]
    encoder = ChunkEncoder(read_spec(path(name)), remember=2000)
    for begin in range(0, len(texts), 500):
        got = [np.frombuffer(x, encoder.dtype).tolist() for x in encoder.encode(texts[begin:begin + 500])]
        assert got == whole_ids(name, texts[begin:begin + 500])


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_arrow_arrays_are_encoded_as_they_are(name):
    texts = ["left out", None, "", "ends in white \n ", " ", "a\n\nb", "x" * 500, "one, two. three", "\n"]
    encoder = ChunkEncoder(read_spec(path(name)))
    for _ in range(2):
        got = encoder.encode(pa.array(texts).slice(1))
        assert [np.frombuffer(x, encoder.dtype).tolist() for x in got] == whole_ids(name, texts[1:])
    assert encoder.encode(pa.array([], pa.string())) == []


def test_counts_equal_the_librarys(documents):
    rows = ODD_ROWS + ODD_ROWS[:3]
    got = sorted((str(r["doc_id"]), r["n_bytes"], r["n_tokens"], r["over_limit"])
                 for r in token_counts.count_tokens(documents(rows), path(BYTES)).collect())
    want = [(str(i), len((t or "").encode()), len(x), len(x) > 1024)
            for (i, t, _), x in zip(rows, whole_ids(BYTES, [t for _, t, _ in rows]))]
    assert got == sorted(want)
    assert token_counts.count_tokens(documents([]), path(BYTES)).count() == 0


def test_variable_length_coding_round_trip():
    draw = np.random.default_rng(2)
    for n in (0, 1, 3, 4, 1001):
        ranks = (draw.integers(0, 1 << 32, n) >> draw.integers(0, 32, n)).astype(np.uint32)
        control, data = token_files.pack_ranks(ranks)
        assert len(control) == -(-n // 4)
        assert (token_files.unpack_ranks(control, data, n) == ranks).all()


def test_token_files_give_back_every_document_in_order(spark, documents, tmp_path):
    rows = ODD_ROWS + [(i, f"document {i} " * (i % 5), "a") for i in range(20, 400)]
    token_files.write_token_files(documents(rows), str(tmp_path / "files"), path(WORDS), 2)
    got = token_files.read_documents(spark, str(tmp_path / "files"), token_files.ids_checksum, "ids_crc32 long").collect()
    got = sorted(got, key=lambda r: r["start"])
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0]))
    start = 0
    for r, (doc_id, _, _), ids in zip(got, rows, whole_ids(WORDS, [t for _, t, _ in rows]), strict=True):
        ids = np.array([*ids, 2], "<u4")
        assert tuple(r) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    token_files.write_token_files(documents([]), str(tmp_path / "none"), path(WORDS), 2)
    assert token_files.read_documents(spark, str(tmp_path / "none"), token_files.ids_checksum, "ids_crc32 long").count() == 0


def unpacked(pieces):
    docs, sequences = {}, {}
    for r in pieces:
        ids = np.frombuffer(r["ids"], "<u2").tolist()
        docs.setdefault((str(r["doc_id"]), r["doc_tokens"]), []).append((r["start"], ids))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], len(ids), r["source"]))
    return docs, sequences


def test_packing_places_every_token_once_in_proportion(documents):
    rows = ODD_ROWS + [(i, "some words of text " * (1 + i % 30), "abc"[i % 7 % 3]) for i in range(100, 3000)]
    docs, sequences = unpacked(packing.pack_documents(documents(rows).repartition(4), path(BYTES), 1).collect())
    for (i, text, _), ids in zip(rows, whole_ids(BYTES, [t for _, t, _ in rows])):
        pieces = sorted(docs[str(i), len(ids) + 1])
        assert [x for _, piece in pieces for x in piece] == [*ids, 1]
        assert [s for s, _ in pieces] == np.cumsum([0] + [len(p) for _, p in pieces[:-1]]).tolist()
    totals, off = {}, []
    for pieces in sequences.values():
        place = 0
        for offset, n, source in sorted(pieces, key=lambda p: p[0]):
            assert offset == place
            place += n
            totals[source] = totals.get(source, 0) + n
        assert place <= packing.LENGTH
        off.append(place < packing.LENGTH)
    assert sum(off) <= 1
    for source in "abc":
        share = totals[source] / sum(totals.values())
        near = [abs(sum(n for _, n, s in p if s == source) / packing.LENGTH - share) < 0.15 for p in sequences.values()]
        assert sum(near) > 0.9 * len(near)
    assert packing.pack_documents(documents([]), path(BYTES), 1).count() == 0


def test_leftovers_of_many_small_sources_never_meet_in_one_task(documents, monkeypatch):
    monkeypatch.setattr(packing, "TASK_TOKENS", 20_000)
    rows = [(i, "some words of text " * (1 + i % 30), f"site{i % 400}") for i in range(3000)]
    pieces = packing.pack_documents(documents(rows).repartition(4), path(BYTES), 1).collect()
    tasks = {}
    for r in pieces:
        task = r["sequence_id"] >> 32
        tasks[task] = tasks.get(task, 0) + len(r["ids"]) // 2
    assert sum(tasks.values()) == sum(len(x) + 1 for x in whole_ids(BYTES, [t for _, t, _ in rows]))
    assert max(n for task, n in tasks.items() if task >> 26) < 2 * packing.TASK_TOKENS
