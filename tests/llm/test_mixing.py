from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import mixing, sharding

from .conftest import ODD, prose, rows_to_docs


def test_targets_share_by_weight_and_pass_on_what_a_source_cannot_give():
    assert mixing.targets([100, 100, 100]) == [200.0, pytest.approx(500 / 3), pytest.approx(250 / 3)]
    assert sum(mixing.targets([10, 1000, 5, 0, 70])) == pytest.approx(1.5 * 1085)
    assert mixing.targets([]) == [] and mixing.targets([0, 0]) == [0.0, 0.0]


def test_a_mix_meets_its_targets_and_reruns_agree(spark):
    docs = rows_to_docs(spark, [(i, prose(i, 20 + i * 7 % 90), "abc"[i % 7 % 3] if i % 10 else None) for i in range(400)])
    found = mixing.mix(docs).collect()
    assert len(found) == 400 and all(r.taken <= 2 * r.size for r in found)
    for target in {r.target for r in found}:
        own = [r for r in found if r.target == target]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - target) <= 0.02 * target
    assert sorted(map(tuple, found)) == sorted(map(tuple, mixing.mix(docs.repartition(5)).collect()))
    copies = mixing.mixed_documents(docs)
    assert copies.columns == docs.columns
    times = {r.doc_id: round(r.taken / r.size + 1e-9) for r in found}
    assert copies.count() == pytest.approx(sum(times.values()), abs=4)


def test_every_stretch_of_the_schedule_is_near_the_weights(spark):
    slots = sorted(mixing.schedule(spark, [60, 30, 10], [60.0, 30.0, 10.0]).collect())
    for start in range(0, 80, 20):
        part = [s.source for s in slots[start:start + 20]]
        assert abs(part.count(0) - 12) <= 2 and abs(part.count(1) - 6) <= 2
    second = [(s["pass"], s.block) for s in slots if s.source == 1]
    assert second == [divmod(k, 30) for k in range(len(second))]


def test_a_mix_of_odd_rows(odd, none):
    found = mixing.mix(odd).collect()
    assert len(found) == len(ODD)
    assert sorted(r.size for r in found) == sorted(len((t or "").encode().split()) for _, t, _ in ODD)
    assert all(0 <= r.taken <= 2 * r.size for r in found)
    assert mixing.mixed_documents(odd).count() > 0
    assert mixing.mix(none).collect() == mixing.mixed_documents(none).collect() == []


@pytest.mark.parametrize("bucket_bytes", [1000, 1 << 20])
def test_shards_hold_every_row_once_in_random_order(spark, odd, none, bucket_bytes):
    docs = rows_to_docs(spark, [(i, prose(i, 30), "a") for i in range(203)])
    placed = sharding.shard_of_documents(docs, bucket_bytes=bucket_bytes).collect()
    assert sorted(r.doc_id for r in placed) == list(range(203))
    sizes = [sorted(r.slot for r in placed if r.shard == s) for s in range(16)]
    assert all(s == list(range(len(s))) for s in sizes) and {len(s) for s in sizes} == {12, 13}
    order = [r.doc_id for r in sorted(placed, key=lambda r: (r.shard, r.slot))]
    assert 50 < sum(a < b for a, b in zip(order, order[1:])) < 150
    again = sharding.shard_of_documents(docs.repartition(7), bucket_bytes=bucket_bytes).collect()
    assert sorted(map(str, again)) == sorted(map(str, placed))
    assert sorted(r.size for r in sharding.shard_of_documents(odd, bucket_bytes=bucket_bytes).collect()) == sorted(
        len((t or "").encode()) + 1 for _, t, _ in ODD)
    assert sharding.shard_of_documents(none).collect() == []


def test_a_source_of_one_long_document_stays_in_the_mix(spark):
    docs = rows_to_docs(spark, [(1, "word " * 10_000, "c")] + [(i, "word " * 50, "ab"[i % 2]) for i in range(2, 400)])
    kept = mixing.mixed_documents(docs).groupBy("source").count().collect()
    assert {r["source"]: r["count"] for r in kept}["c"] == 1 and len(kept) == 3


def _plain_mix(docs, block_words):
    """(slot, source, words) for every slot, dealing each source's words one by one."""
    order = docs.select("source", "doc_id", "text", F.xxhash64(F.lit(11), "doc_id", F.size(F.split("text", " ")).cast("long")).alias("h")).collect()
    streams = {}
    for r in sorted(order, key=lambda r: (r.source, r.h)):
        streams.setdefault(r.source, []).extend((r.doc_id, w) for w in r.text.split())
    names, sizes = list(streams), [len(s) for s in streams.values()]
    wanted = mixing.targets(sizes)
    blocks = [max(1, n // block_words, min(n, mixing.LEAST_BLOCKS)) for n in sizes]
    slots = [w * b / n for w, b, n in zip(wanted, blocks, sizes)]
    used, out = Counter(), []
    for slot in range(round(sum(slots))):
        point, i = (slot + 1) * mixing.GOLDEN % 1, 0
        while i < len(slots) - 1 and sum(slots[:i + 1]) / sum(slots) <= point:
            i += 1
        turn, block = divmod(used[i], blocks[i])
        used[i] += 1
        if turn < mixing.MOST_REPEATS:
            edges = [-(-b * sizes[i] // blocks[i]) for b in (block, block + 1)]
            out.append((slot, names[i], streams[names[i]][edges[0]:edges[1]]))
    return out


def test_the_mix_and_the_words_taken_equal_those_of_a_plain_schedule(spark):
    docs = rows_to_docs(spark, [(i, " ".join(f"d{i}w{j}" for j in range(1 + i * 37 % 400)), "abc"[i * i % 3]) for i in range(90)])
    expected = _plain_mix(docs, 1024)
    found = {}
    for r in mixing.mixed_blocks(docs).orderBy("slot", "place").collect():
        found.setdefault((r.slot, r.source), []).extend((r.doc_id, w) for w in r.text.split())
    assert [(*k, v) for k, v in found.items()] == expected
    taken = Counter(i for _, _, words in expected for i, _ in words)
    assert {r.doc_id: r.taken for r in mixing.mix(docs).collect()} == {i: taken[i] for i in range(90)}


def test_blocks_of_odd_rows(odd, none):
    found = mixing.mixed_blocks(odd).collect()
    assert found and all(r.text.strip() for r in found) and {None, 7, 8} <= {r.doc_id for r in found}
    assert mixing.mixed_blocks(none).collect() == []
