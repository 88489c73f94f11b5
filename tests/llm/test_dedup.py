import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from ledgerline.llm import exact_dedup, simhash_dedup
from ledgerline.llm.components import connected_components

from .conftest import ODD, prose, rows_to_docs


def _digest(text):
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()


@pytest.mark.parametrize("support", [0.001, 0.2])
def test_copies_match_a_plain_grouping_with_and_without_frequent_texts(spark, support):
    texts = ["one  text", "one text", "one\ttext", "another", "", None, " "] * 3 + [f"single {i}" for i in range(20)] + ["one text"] * 30
    docs = rows_to_docs(spark, [(100 - i, t, "a") for i, t in enumerate(texts)])
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[_digest(t)].append(100 - i)
    expected = {(i, min(ids), len(ids), i == min(ids), d) for d, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_dedup.mark_copies(docs, support=support).collect()} == expected
    kept = exact_dedup.drop_copies(docs, support=support)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(ids) for ids in groups.values())


@pytest.mark.parametrize("support", [0.001, 0.1])
def test_one_row_stays_of_repeated_rows_and_rows_without_an_id(odd, support):
    marked = exact_dedup.mark_copies(odd, support=support).collect()
    assert len(marked) == len(ODD)
    stays = [r for r in marked if r.kept]
    assert len({r.text_sha256 for r in stays}) == len(stays) == len({_digest(t) for _, t, _ in ODD})
    assert len(exact_dedup.drop_copies(odd, support=support).collect()) == len(stays)


def test_no_rows_have_no_copies(none):
    assert exact_dedup.mark_copies(none).collect() == exact_dedup.drop_copies(none).collect() == []


def _plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_bit_by_bit_count():
    for text in ["", "One", "one TWO", "a b c", "É a b a b a b", prose(3, 300)]:
        assert simhash_dedup.fingerprint(text.encode()) == _plain_fingerprint(text)


def _components(fps, radius):
    label = list(range(len(fps)))
    for i in range(len(fps)):
        for j in range(i):
            if int(fps[i] ^ fps[j]).bit_count() <= radius:
                a, b = label[i], label[j]
                label = [min(a, b) if x in (a, b) else x for x in label]
    return label


@pytest.mark.parametrize("shard_size", [4, 4096])
def test_links_join_exactly_what_brute_force_joins(spark, shard_size):
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 63, 12, np.uint64)
    flips = [np.uint64(sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False))) for _ in range(240)]
    fps = np.unique(np.array([centres[i % 12] ^ f for i, f in enumerate(flips)], np.uint64))
    table = spark.createDataFrame([(int(x),) for x in fps.view(np.int64)], "fp long")
    links = simhash_dedup.links(table, 3, shard_size)
    assert links.count() < 10 * 4 * len(fps)
    root = {r.node: r.component for r in connected_components(links).collect()}
    got = [root.get(int(x), int(x)) for x in fps.view(np.int64)]
    expected = _components(fps, 3)
    assert len(set(zip(got, expected))) == len(set(got)) == len(set(expected))


def test_components_of_a_long_path_and_a_ring(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7), (100, 101)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100}
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_near_duplicates_of_odd_rows(odd, none):
    found = simhash_dedup.near_duplicates(odd).collect()
    assert len(found) == len(ODD)
    group = {r.doc_id: r.component_id for r in found}
    assert group[1] == group[2] == group[3] == 1 and group[6] == group[5] == 5 and group[None] is None
    kept = simhash_dedup.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 0, 1, 5, 7, 8, 8, 9, 10, 11, 12]
    assert simhash_dedup.near_duplicates(none).collect() == simhash_dedup.drop_near_duplicates(none).collect() == []


def test_an_edited_copy_of_a_long_text_is_dropped(spark):
    text = prose(1, 2000)
    docs = rows_to_docs(spark, [(4, text, "a"), (9, text.replace("karan", "changed", 1), "a"), (2, prose(2, 2000), "a")])
    assert sorted(r.doc_id for r in simhash_dedup.drop_near_duplicates(docs).collect()) == [2, 4]
