import math
import zlib
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm import suffix_tree_lm, toxicity

from .conftest import ODD, prose, rows_to_docs


def test_base_scores_match_plain_counts_and_contexts_help_on_held_out_texts(spark):
    # After "left" comes "right", after "up" comes "down": only a context can tell.
    import random
    rng = random.Random(3)
    texts = [" ".join(w for _ in range(40) for w in rng.choice([("left", "right"), ("Up", "down"), ("odd%d" % rng.randrange(400),)])) for _ in range(300)]
    found = {r.doc_id: r for r in suffix_tree_lm.score(rows_to_docs(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect()}
    tokens = {i: [*t.lower().split(), None] for i, t in enumerate(texts)}
    held_out = {i for i in tokens if zlib.crc32(str(i).encode()) % 5 == 1}
    counts = Counter(w for i, ws in tokens.items() if i not in held_out for w in ws)
    total = sum(counts.values())
    for i, ws in tokens.items():
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i in held_out, len(ws), sum(w in counts for w in ws), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in ws))
    assert sum(found[i].score for i in held_out) > 0.8 * sum(found[i].base_score for i in held_out)


def test_next_word_probabilities_add_up_to_one(spark):
    docs = rows_to_docs(spark, [(i, prose(i, 80) + " red and one blue and two" * 5, "a") for i in range(60)]).select("text")
    vocabulary = suffix_tree_lm.word_counts(docs).cache()
    counts = {r.word: r.n for r in vocabulary.collect()}
    total, distinct = sum(counts.values()), len(counts)
    words, levels = suffix_tree_lm.grow(docs, vocabulary, total, distinct)
    base, nodes = {r.key: r.value for r in words.collect()}, [{r.key: r.value for r in level.collect()} for level in levels]
    assert nodes[0] and nodes[1]
    unseen = math.log10(0.5 / (total + 0.5 * (distinct + 1)))
    for before in ["karan red and", "two blue and", "blue and", "loran karan", "one blue red"]:
        each = []
        for word in [*base, 12345]:
            run = np.array([*(suffix_tree_lm.word_hash(w.encode()) for w in before.split()), word])
            value = base.get(word, unseen)
            for depth, level in enumerate(nodes[:len(run) - 1], 1):
                context = suffix_tree_lm.contexts(run, depth)[-1]
                value += level.get(int(context), 0.0) + level.get(int(context ^ word), 0.0)
            each.append(10 ** value)
        assert sum(each) == pytest.approx(1)


def test_rare_phrases_are_learned_whatever_the_size_of_the_corpus(spark, monkeypatch):
    # "left" and "right" are a share of 1 in 4,000 each; most other words occur once.
    texts = [" ".join(f"w{i}x{j}" for j in range(4000)) + " left right" for i in range(100)]
    docs = rows_to_docs(spark, [(i, t, "a") for i, t in enumerate([*texts, "left right", "right left"])])
    scores = []
    for share in (1e-6, 1e-2):  # nodes that are broadcast, and nodes that are joined
        monkeypatch.setattr(suffix_tree_lm, "COMMON_SHARE", share)
        found = {r.doc_id: r for r in suffix_tree_lm.score(docs, held_out=docs.doc_id >= 100).collect()}
        assert found[100].base_score == pytest.approx(found[101].base_score)
        assert found[100].score > found[100].base_score + 3 and found[100].score > found[101].score + 3
        scores.append([found[i].score for i in range(102)])
    assert scores[0] == pytest.approx(scores[1])


def test_scoring_odd_rows(odd, none):
    found = suffix_tree_lm.score(odd).collect()
    assert sorted(r.n_tokens for r in found) == sorted(len((t or "").encode().split()) + 1 for _, t, _ in ODD)
    assert all(r.score < 0 and math.isfinite(r.score) for r in found)
    assert suffix_tree_lm.score(none).collect() == []


def _labelled(spark, n=400):
    """Made-up prose; every fourth text has one of three made-up insults."""
    rows = [(i, prose(i, 40) + (f" you {['grubnik', 'Zorf!', 'plonkard.'][i // 4 % 3]} there" if i % 4 == 0 else ""), "a") for i in range(n)]
    return rows_to_docs(spark, rows), spark.createDataFrame([(i, int(i % 4 == 0), 1) for i in range(n)], "doc_id long, toxic int, quality int")


def test_toxic_texts_are_told_from_clean_ones_that_were_not_learned_from(spark):
    docs, labels = _labelled(spark)
    index = toxicity.fit(docs, labels.where("doc_id % 10 < 6"))
    found = toxicity.score_toxicity(docs, index).collect()
    assert len(found) == 400 and all(0 <= r.score <= 1 for r in found)
    assert {r.doc_id for r in found if r.predicted} == set(range(0, 400, 4))
    assert all(r.evidence and r.evidence[0].doc_id % 4 == 0 for r in found if r.predicted)


def test_block_max_search_finds_the_nearest_examples_of_a_full_comparison():
    rng = np.random.default_rng(5)
    vectors = [dict(Counter(rng.integers(0, 30, rng.integers(1, 8)).tolist())) for _ in range(700)]
    index = toxicity.ExampleIndex([f"w{i}" for i in range(30)], list(range(700)), vectors, rng.integers(0, 2, 700).tolist(), block=16)
    for query in vectors[:40]:
        at, values = index.vector(query)
        every = values @ index.weights[at]
        places, cosines = index.nearest(query)
        assert cosines == pytest.approx(np.sort(every)[::-1][:len(cosines)], abs=1e-5) and len(places) == 15


def test_toxicity_of_odd_rows_and_without_labels(spark, odd, none):
    docs, labels = _labelled(spark)
    index = toxicity.fit(docs, labels)
    assert toxicity.score_toxicity(odd, index).count() == len(ODD)
    assert toxicity.score_toxicity(none, index).collect() == []
    odd_labels = spark.createDataFrame([(None, 1), (1, None), (2, 1), (2, 0), (8, 0)], "doc_id long, toxic int")
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(odd, toxicity.fit(odd, odd_labels)).collect())
    assert {r.score for r in toxicity.score_toxicity(odd, toxicity.fit(odd, odd_labels.limit(0))).collect()} == {0.0}
