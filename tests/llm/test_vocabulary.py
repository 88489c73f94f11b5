import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken

from ledgerline.llm import merge_replay, source_divergence, spelling_variants

from .conftest import ODD, prose, rows_to_docs


def _near(a, b):
    """One inserted, deleted or replaced character apart, by trying every change of the longer word."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _plain_variants(texts, min_count=5, min_length=6, factor=5):
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if n >= min_count and len(w) >= min_length}
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= factor * counts[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, n, len(near[w]), form[w], counts.get(form[w]), root(w)) for w, n in counts.items()}


@pytest.mark.parametrize("part_words", [4096, 5])
def test_variants_match_a_comparison_of_all_words(spark, part_words):
    rng = random.Random(3)
    words = {"".join(rng.choice("abÉ") for _ in range(rng.randint(5, 9))) for _ in range(400)} | {"a" * 300, "a" * 299 + "b", "a" * 301}
    texts = [" ".join([w] * rng.choice([1, 5, 5, 6, 30, 180, 1000])) for w in sorted(words)] + [None, "", "ABABAB-ababab"]
    found = spelling_variants.group_variants(rows_to_docs(spark, [(i, t, "a") for i, t in enumerate(texts)]), part_words=part_words)
    rows = [(r.word, r.n, r.n_near, r.form, r.form_n, r.root) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _plain_variants(texts)


def test_variants_of_odd_documents(odd, none):
    found = spelling_variants.group_variants(odd, min_count=1).collect()
    assert {(r.word, r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == _plain_variants([t for _, t, _ in ODD], min_count=1)
    assert spelling_variants.group_variants(none).collect() == []


TEXTS = ["", None, "it's  12 o'clock\n\n  now ", " leading", "a" * 5000, "aaa  " * 50, "é漢字😀  x\x1c y\x85 z", "<|endoftext|>", "ab" * 999, "\0 \0",
         "tokeniser Straße, naïveté; 3.14 " * 20, prose(4, 500)]


def _reference_encoding():
    merges = merge_replay.load_merges(os.path.join(os.environ["TOKENIZER_DIR"], merge_replay.RANK_FILE))
    return tiktoken.Encoding("same", pat_str=merge_replay.SPLIT_PATTERN, mergeable_ranks=merges.ranks, special_tokens={})


def test_token_ids_match_the_tokenizer_library_and_decode_to_the_text(spark, odd, none):
    expected = _reference_encoding()
    docs = rows_to_docs(spark, [(i, t, "a") for i, t in enumerate(TEXTS)])
    for r in merge_replay.decode(merge_replay.encode(docs)).collect():
        text = TEXTS[r.doc_id] or ""
        assert r.ids == expected.encode_ordinary(text) and bytes(r.decoded).decode() == text
    decoded = sorted(bytes(r.decoded).decode() for r in merge_replay.decode(merge_replay.encode(odd)).collect())
    assert decoded == sorted(t or "" for _, t, _ in ODD)
    assert merge_replay.encode(none).collect() == []


def test_merges_of_random_letters_match_the_tokenizer_library():
    expected, rng = _reference_encoding(), random.Random(8)
    words = ["".join(rng.choice("theraniso ") for _ in range(rng.randint(1, 60))).replace(" ", "") or "x" for _ in range(3000)]
    merges = merge_replay.load_merges(os.path.join(os.environ["TOKENIZER_DIR"], merge_replay.RANK_FILE))
    found = merge_replay.replay([w.encode() for w in words], merges)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [expected.encode_ordinary(w) for w in words]


def _plain_audit(docs, min_docs=3, top=200):
    counts, seen, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in docs:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups.add((lang, source))
        counts[lang, source].update(terms)
        counts[lang, None].update(terms)
        seen[lang].update(set(terms))
    out = set()
    for lang, source in groups:
        kept = [t for t, n in seen[lang].items() if n >= min_docs]

        def share(group, term):
            c = counts[lang, group]
            return 1 + 10 ** 9 * (c[term] + 1) // (sum(c[t] for t in kept) + len(kept))

        def cost(other, term):
            p, q = share(source, term), share(other, term)
            return (p - q) ** 2 // q

        pairs = [(-sum(cost(o, t) for t in kept), o.encode()) for g, o in groups if g == lang and o != source]
        terms = [(-cost(None, t), t.encode()) for t in kept if counts[lang, source][t] and share(source, t) > share(None, t)]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)}
    return out


def test_source_audit_matches_plain_sums_over_all_terms(spark, none):
    rng = random.Random(5)
    docs = [(rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "é", None, "s5"]), prose(rng.randint(0, 30), rng.randint(1, 40)) + f" Über x{'abcdefg'[i % 7]}")
            for i in range(60)] + [("fr", "alone", "few words"), ("fr", "empty", None), ("it", "one", "")]
    table = spark.createDataFrame([(*d, 1) for d in docs], "lang string, source string, text string, n int")
    for top in (200, 3):
        assert {tuple(r) for r in source_divergence.audit_sources(table, top=top).collect()} == _plain_audit(docs, top=top)
    assert source_divergence.audit_sources(none).collect() == []


def test_shares_stay_exact_for_huge_counts():
    counts, whole = np.array([0, 10 ** 14]), np.array([3 * 10 ** 14, 3 * 10 ** 14])
    assert source_divergence.shares(counts, whole).tolist() == [1 + 10 ** 9 * (c + 1) // (3 * 10 ** 14) for c in (0, 10 ** 14)]
