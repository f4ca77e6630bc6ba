import random

import xxhash
from pyspark.sql import functions as F

from shelfwise.llm.simhash import close_fingerprints, keep_one, near_duplicates
from shelfwise.llm.components import connected_components


def plain_simhash(text, k=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(nodes, linked):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    vocabulary = ["Sun", "moon", "été", "river", "STONE", "leaf", "x"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(60)]
    texts += [texts[0], texts[0] + "\n", "", None, "one", " ", "a b c", texts[1] + " x", "word " * 5000]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    rows.append(rows[5])
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fp string")).collect()
    assert len(got) == len(rows)
    prints = {i: plain_simhash(t) for i, t, _ in rows}
    group = plain_groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    for r in got:
        assert r.fingerprint == f"{prints[r.doc_id]:016x}"
        assert r.component_id == group[r.doc_id]


def test_rows_without_id_and_empty_table(spark):
    df = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (None, "other words stand here")], "doc_id long, text string")
    got = {(r.doc_id, r.component_id) for r in near_duplicates(df).collect()}
    assert got == {(None, 7), (7, 7), (None, None)}
    assert near_duplicates(df.where("false")).count() == 0


def test_keeps_one_of_each_group_if_ids_clash(spark):
    a, b, c = "sun moon river stone leaf", "other words stand in this text", "a third text without any id"
    rows = [(1, a, 0), (1, b, 0), (2, b, 0), (3, a, 0), (1, b, 0), (None, a, 0), (None, c, 0), (None, c, 0)]
    kept = keep_one(spark.createDataFrame(rows, "doc_id long, text string, digest int")).collect()
    assert sorted(map(tuple, kept), key=str) == [(1, b, 0), (1, a, 0), (None, c, 0)]


def test_links_connect_every_pair_within_the_distance(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(4)]
    values = set(base)
    for _ in range(80):
        v = rng.choice(sorted(values))
        for b in rng.sample(range(64), rng.randint(1, 4)):
            v ^= 1 << b
        values.add(v)
    values = [v - (1 << 64) if v >> 63 else v for v in sorted(values)]
    df = spark.createDataFrame([(v,) for v in values], "fp long")
    for bits in (1, 2, 3):
        edges = close_fingerprints(df, bits)
        assert edges.where(F.bit_count(F.expr("a ^ b")) > bits).count() == 0
        got = {r.node: r.component for r in connected_components(edges, "a", "b").collect()}
        want = plain_groups(values, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= bits)
        assert {v: got.get(v, v) for v in values} == want


def test_long_chain_is_one_component(spark):
    n = 300
    edges = spark.range(n).selectExpr("id a", "id + 1 b")
    assert {r.component for r in connected_components(edges, "a", "b").collect()} == {0}
