from collections import defaultdict
from zlib import crc32

from corpus_rows import ODD, frame, stored, texts

from churnwise.llm import sharding


def test_catalog_holds_every_document_in_even_shards(spark, data_dir):
    rows = sharding.shard_catalog(spark, data_dir, shards=10).collect()
    texts = {r["doc_id"]: r["text"] for r in sharding.table(spark, data_dir, "documents").collect()}
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    places, sizes = defaultdict(list), defaultdict(int)
    for r in rows:
        body = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(body) + 16, crc32(body))
        places[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert all(sorted(p) == list(range(len(p))) for p in places.values()) and len(places) == 10
    mean = sum(sizes.values()) / 10
    assert max(sizes.values()) < 1.02 * mean and min(sizes.values()) > 0.98 * mean


def test_editing_a_map_moves_few_slots():
    slot_bytes = [100 + s % 7 for s in range(1000)]
    first = sharding.deal_slots(slot_bytes, 10)
    assert sharding.deal_slots(slot_bytes, 10, first) == first
    grown = sharding.deal_slots(slot_bytes, 11, first)
    assert 80 <= sum(a != b for a, b in zip(first, grown)) <= 110
    assert all(b == 10 for a, b in zip(first, grown) if a != b)


def test_a_later_version_edits_the_stored_map(spark, tmp_path):
    path = str(tmp_path / "map")
    records = spark.range(6400).selectExpr("cast(id % 640 as int) virtual_slot", "20L size")
    assert sharding.store_map(records, path, 4, slots=640) == 1
    assert sharding.store_map(records, path, 5, slots=640, after=1) == 2
    old, new = ({r["virtual_slot"]: r["shard"] for r in sharding.read_map(spark, path, v).collect()} for v in (1, None))
    assert len(new) == 640 and all(new[s] == 4 for s in new if new[s] != old[s])


def test_more_shards_on_a_stored_map_move_few_documents(spark, tmp_path):
    path = str(tmp_path / "map")
    docs = texts(spark, [f"text {i}" for i in range(4000)])
    old, new = ([(r["doc_id"], r["shard"]) for r in sharding.shard_documents(docs, n, path).collect()] for n in (4, 5))
    assert len(old) == len(new) == 4000
    old, new = dict(old), dict(new)
    moved = [d for d in old if new[d] != old[d]]
    assert len(new) == 4000 and 600 < len(moved) < 1000 and all(new[d] == 4 for d in moved)


def test_odd_rows_keep_their_columns(spark, tmp_path):
    out = sharding.shard_documents(frame(spark, ODD).selectExpr("*", "1 shard", "2 size"), shards=3)
    assert sorted(out.columns) == sorted(["doc_id", "text", "lang", "source", "n_chars", "size", "shard"])
    assert out.count() == len(ODD)
    clashing = sharding.shard_documents(frame(spark, ODD).selectExpr("*", "1 slot", "2 _slot", "3 dealt", "4 _shard"), shards=3)
    assert {tuple(r)[5:9] for r in clashing.collect()} == {(1, 2, 3, 4)} and clashing.columns[-1] == "shard"
    assert sharding.shard_catalog(spark, stored(spark, ODD, tmp_path)).count() == len(ODD)
    assert sharding.shard_documents(frame(spark, [])).count() == 0
