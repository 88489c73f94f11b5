import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row
from tokenizers import Tokenizer

from ledgerline.llm import packing, queries

from .conftest import ODD, prose

TOKENIZERS = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))


@pytest.mark.parametrize("text", [
    "", " ", "a b", "a  b", "a   b", " a", "a ", "a \n b", "a\n b\n\nc", "a  b", "it's 12 o'clock!!", "\t x", "é 漢字 😀  y", prose(2, 400)])
def test_words_encoded_one_by_one_give_the_tokenizers_ids(tokenizer, text):
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(packing.encode(pa.array([text]), TOKENIZERS)[0].as_py(), "<u2").tolist() == expected


def _best_fit(lengths, capacity):
    """Best-fit decreasing, one piece at a time over all open bins."""
    bins = []
    for size in sorted(lengths, reverse=True):
        fits = [(r, i) for i, r in enumerate(bins) if r >= size]
        if fits:
            bins[min(fits)[1]] -= size
        else:
            bins.append(capacity - size)
    return bins


@pytest.mark.parametrize("seed", range(8))
def test_the_plan_equals_best_fit_decreasing_piece_by_piece(seed):
    rng = random.Random(seed)
    capacity = rng.choice([7, 16, 100])
    lengths = [rng.randint(1, capacity) for _ in range(rng.randint(1, 400))]
    used = defaultdict(list)
    for size, first, n, bin0, each, offset in packing.plan_best_fit(Counter(lengths), capacity):
        for j in range(n):
            used[bin0 + j // each].append((offset + j % each * size, size))
    assert Counter(s for b in used.values() for _, s in b) == Counter(lengths)
    for parts in used.values():
        ends = 0
        for offset, size in sorted(parts):
            assert offset == ends
            ends += size
        assert ends <= capacity
    assert sorted(capacity - sum(s for _, s in b) for b in used.values()) == sorted(_best_fit(lengths, capacity))


def test_packed_pieces_lie_gapless_and_hold_the_documents_ids(odd, none, tokenizer):
    packed = {r.sequence_id: r for r in packing.pack(odd, TOKENIZERS).collect()}
    held = {i: np.frombuffer(r.ids, "<u2") for i, r in packed.items()}
    assert all(r.n_tokens == len(held[i]) for i, r in packed.items())
    found = [Row(sequence_id=i, **p.asDict()) for i, r in packed.items() for p in r.pieces]
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id].append(r)
    for parts in sequences.values():
        assert [o for o, _ in sorted(parts)] == [sum(n for _, n in sorted(parts)[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 1024
    total = 0
    for i, text, _ in ODD:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        total += len(ids)
        if i not in (None, 8):  # ids that occur twice
            parts = sorted(documents[i], key=lambda r: r.piece)
            assert [p.piece for p in parts] == list(range(len(parts)))
            assert all(p.length == 1024 for p in parts[1:])
            assert all((ids[p.start:p.start + p.length] == held[p.sequence_id][p.offset:p.offset + p.length]).all() for p in parts)
    assert sum(r.length for r in found) == total
    assert packing.pack(none, TOKENIZERS).collect() == []


def test_token_ids_move_once_to_their_sequences(spark, tokenizer):
    texts = [(i, prose(i, 5 + i % 7)) for i in range(60)]
    packed = packing.pack(spark.createDataFrame(texts, "doc_id long, text string").repartition(5), TOKENIZERS, capacity=64)
    plan = packed._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan and plan.count("Join") == plan.count("rightHint=(strategy=broadcast)")
    placed = sorted((r.sequence_id, p.offset, p.length) for r in packed.collect() for p in r.pieces)
    assert sum(n for _, _, n in placed) == sum(len(tokenizer.encode(text, add_special_tokens=False).ids) + 1 for _, text in texts)
    assert all(b[1] == (a[1] + a[2] if a[0] == b[0] else 0) for a, b in zip(placed, placed[1:]))


def test_digests_are_those_of_the_ids_in_the_sequences(spark, odd, tokenizer, tmp_path, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", TOKENIZERS)
    odd.write.parquet(str(tmp_path / "documents.parquet"))
    texts = {i: text for i, text, _ in ODD if i not in (None, 8)}
    found = [r for r in queries.packed_sequences(spark, str(tmp_path)).collect() if r.doc_id in texts]
    assert {r.doc_id for r in found} == set(texts)
    for r in found:
        ids = np.array([*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32
