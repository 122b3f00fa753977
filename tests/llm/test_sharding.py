import zlib

from nightledger.llm import sharding
from tests.llm.conftest import ODD_ROWS


def placed(docs, shards, slots=64, current=None, slack=0.0):
    records = sharding.measured_records(docs, slots)
    slot_map = sharding.deal_slots(sharding.slot_bytes(records), shards, current, slack)
    return records, slot_map, [r.asDict() for r in sharding.assign_shards(records, slot_map).collect()]


def test_every_record_has_a_place_and_sizes_are_near_equal(documents):
    rows = [(i, "x" * (37 * i % 211), "a") for i in range(3000)]
    _, _, got = placed(documents(rows), 7, slots=512)
    assert sorted(r["doc_id"] for r in got) == list(range(3000))
    loads = {}
    for r in got:
        assert r["size"] == len(rows[r["doc_id"]][1]) + 16 and r["text_crc32"] == zlib.crc32(rows[r["doc_id"]][1].encode())
        loads.setdefault(r["shard"], []).append(r)
    sizes = [sum(r["size"] for r in x) for x in loads.values()]
    assert len(sizes) == 7 and max(sizes) - min(sizes) < 0.01 * max(sizes)
    for x in loads.values():
        assert sorted(r["slot"] for r in x) == list(range(len(x)))


def test_odd_rows_and_an_empty_table(documents):
    _, _, got = placed(documents(ODD_ROWS + ODD_ROWS[:2]), 3)
    assert len(got) == len(ODD_ROWS) + 2 and {r["size"] for r in got if r["doc_id"] in (3, 4)} == {16}
    assert placed(documents([]), 3)[2] == []


def test_rebalancing_moves_few_slots_and_versions_are_kept(spark, documents, tmp_path):
    records, first, _ = placed(documents([(i, "text", "a") for i in range(2000)]), 4)
    sharding.store_map(first, str(tmp_path / "map"), 1)
    first = sharding.read_map(spark, str(tmp_path / "map"), 1)
    second = sharding.deal_slots(sharding.slot_bytes(records), 5, first, slack=0.02)
    sharding.store_map(second, str(tmp_path / "map"), 2)
    before = {r["virtual_slot"]: r["shard"] for r in sharding.read_map(spark, str(tmp_path / "map"), 1).collect()}
    after = {r["virtual_slot"]: r["shard"] for r in sharding.read_map(spark, str(tmp_path / "map"), 2).collect()}
    moved = [s for s in before if before[s] != after[s]]
    assert before.keys() == after.keys() and set(after.values()) == set(range(5))
    assert len(moved) <= 0.35 * len(before)
