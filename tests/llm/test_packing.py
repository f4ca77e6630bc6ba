import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from shelfwise.llm.packing import pack, pack_sizes, token_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fewest(sizes, capacity):
    """The least number of bins, by trying every choice."""
    sizes, best = sorted(sizes, reverse=True), len(sizes)

    def go(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(sizes):
            best = len(bins)
            return
        for b in sorted({b for b in bins if b >= sizes[i]}):
            rest = list(bins)
            rest[rest.index(b)] -= sizes[i]
            go(i + 1, rest)
        go(i + 1, [*bins, capacity - sizes[i]])

    go(0, [])
    return best


def test_bins_are_valid_and_near_the_fewest():
    rng, extra = random.Random(2), 0
    for _ in range(300):
        capacity = rng.choice([5, 10, 23])
        sizes = [rng.randint(1, capacity) for _ in range(rng.randint(0, 9))]
        runs = pack_sizes(np.bincount(sizes, minlength=capacity + 1), capacity)
        packed = [s for times, content in runs for s, each in content for _ in range(times * each)]
        assert sorted(packed) == sorted(sizes)
        assert all(times > 0 and sum(s * e for s, e in content) <= capacity for times, content in runs)
        extra += sum(times for times, _ in runs) - fewest(sizes, capacity)
    assert extra <= 6


def test_large_instance_wastes_almost_nothing():
    rng = np.random.default_rng(1)
    counts = np.bincount(np.minimum(rng.lognormal(6, 1.2, 200_000).astype(int) + 1, 4096), minlength=4097)
    bins = sum(times for times, _ in pack_sizes(counts, 4096))
    assert bins <= 1.001 * (counts @ np.arange(4097)) / 4096 + 1


@pytest.mark.parametrize("capacity", [16, 4096])
def test_pieces_match_the_library_and_leave_no_gap(spark, capacity):
    from tokenizers import Tokenizer

    library, rng = Tokenizer.from_file(PATH), random.Random(4)
    parts = ["Sun ", "moon", "\n", "É", "é", " ", "it's", "<|endoftext|>", "\xa0", "\x1c", "…", "日本 ", "12"]
    texts = [None, "", "word " * 9000] + ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts + ["same text"] * 200)],
                                 "doc_id long, text string, length int").repartition(5)
    rows = pack(token_pieces(docs, PATH, capacity=capacity, end_id=1), capacity).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id].append(r)
    for spans in sequences.values():
        spans.sort()
        assert spans[0][0] == 0 and sum(n for _, n in spans) <= capacity
        assert all(a + n == b for (a, n), (b, _) in zip(spans, spans[1:]))
    assert len(documents) == len(texts) + 200
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want = [(n, s, len(ids[s:s + capacity]), zlib.crc32(ids[s:s + capacity].tobytes()))
                for n, s in enumerate(range(0, len(ids), capacity))]
        assert sorted((r.piece, r.start, r["length"], r.ids_crc32) for r in documents[i]) == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack(token_pieces(docs, PATH, capacity=16, end_id=1), 16).count() == 0
