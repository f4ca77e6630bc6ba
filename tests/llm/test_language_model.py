import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import language_model
from shelfwise.llm.language_model import fit


def words(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        text = text.replace(c, " ")
    return [w for w in text.split(" ") if w] + ["</s>"]


def plain_scores(train, texts, order):
    """Modified Kneser-Ney, written out."""
    seen = {k: Counter() for k in range(1, order + 1)}
    for t in train:
        w = ["<s>", *words(t)]
        for k in seen:
            seen[k].update(tuple(w[i:i + k]) for i in range(k == 1, len(w) - k + 1))
    uni = seen[1]
    n, v = sum(uni.values()), len(uni)
    weight = {order: seen[order]}
    for k in range(1, order):
        weight[k] = Counter(g[1:] for g in seen[k + 1])
        weight[k].update({g: c for g, c in seen[k].items() if g[0] == "<s>"})

    def discounts(counts):
        c = [sum(x == i for x in counts) for i in range(1, 5)]
        y = c[0] / max(c[0] + 2 * c[1], 1)
        raw = [i - (i + 1) * y * c[i] / c[i - 1] if c[i - 1] else 0.5 for i in (1, 2, 3)]
        return [0.0] + [min(max(r, 0.1), 0.95 * i) for i, r in zip((1, 2, 3), raw)]

    off = {k: discounts(weight[k].values()) for k in weight}
    after = {}
    for k in weight:
        for g, c in weight[k].items():
            total, freed = after.get(g[:-1], (0, 0))
            after[g[:-1]] = total + c, freed + off[k][min(c, 3)]

    def chance(gram):
        k = len(gram)
        lower = chance(gram[1:]) if k > 1 else 1 / (v + 1)
        if gram[:-1] not in after:
            return lower
        total, freed = after[gram[:-1]]
        return (weight[k][gram] - off[k][min(weight[k][gram], 3)] + freed * lower) / total

    vocabulary = [*(g[0] for g in uni), "never seen"]
    for context in [("<s>",), *list(seen[order - 1])[:5]]:
        assert math.isclose(sum(chance((*context, b)) for b in vocabulary), 1)
    for t in texts:
        w = words(t)
        s = ["<s>", *w]
        yield (len(w), sum((x,) in uni for x in w), sum(math.log10((uni[x,] + 1) / (n + v + 1)) for x in w),
               sum(math.log10(chance(tuple(s[max(0, i - order + 1):i + 1]))) for i in range(1, len(s))))


@pytest.mark.parametrize("order", [2, 3, 4])
def test_equals_plain_model(spark, order):
    rng = random.Random(3)
    vocabulary = ["the", "The", "été", "of", "sun", "moon", "x", "É"] + [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(vocabulary, weights=[9] * 8 + [1] * 60, k=rng.randint(0, 40))) for _ in range(150)]
    texts += [None, "", " \t", "unseen words here", "the " * 20_000, "a\x1cb\xa0c"]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    train = docs.where("doc_id % 3 != 0").repartition(3)
    model = fit(train, order=order)
    got = {r.doc_id: r.s for r in docs.select("doc_id", model.score_column(F.col("text")).alias("s")).collect()}
    want = plain_scores([t for i, t in enumerate(texts) if i % 3], texts, order)
    for i, (n, known, base, score) in enumerate(want):
        assert (got[i].n_tokens, got[i].n_known) == (n, known)
        assert got[i].base_score == pytest.approx(base, rel=1e-9)
        assert got[i].score == pytest.approx(score, rel=1e-6)


def test_no_texts(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    scored = docs.select(fit(docs.where("false")).score_column(F.col("text")).alias("s"))
    assert np.isfinite(scored.first().s.score)
    assert scored.where("false").count() == 0


def test_followers_of_one_word_are_spread(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FILE_ROWS", 500)
    docs = spark.createDataFrame([(i, " ".join(f"the w{i}x{j}" for j in range(50))) for i in range(60)], "doc_id long, text string")
    model = fit(docs, order=2)
    sizes = [model.table("count", 2).rows(part) for part in range(1 << model.bits)]
    assert len(sizes) > 4 and max(sizes) < 2 * sum(sizes) / len(sizes)
