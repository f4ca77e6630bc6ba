"""An interpolated, modified Kneser-Ney model of a corpus, and texts scored by it."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import id_and_text
from shelfwise.llm.hashing import Slices, mix
from shelfwise.llm.packed_tables import FILE_ROWS, PackedTable
from shelfwise.session import work_dir

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(9, 14)]] = True
#: Hashes of the end of a text, which is a token, and of the beginning, which only precedes one.
END, BEGIN = (mix(np.array([n], np.uint64)) for n in (1, 2))
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Tokens counted together in a task, and tokens scored together.
TALLY, SCORED = 2_000_000, 400_000
#: Type of a task's counts of tokens, and of its sums of shares.
COUNTED, SHARED = "uint32", "float64"
_TALLIES = "kind string, part int, keys binary, sums binary"


def tokens(text: str) -> np.ndarray:
    """Hashes of a text's beginning, its words, A-Z in lower case, and its end."""
    data = np.frombuffer(b" " + text.encode("utf-8", "surrogatepass").lower() + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[data])) + 1
    return np.concatenate([BEGIN, Slices(data).of(edges[::2], edges[1::2]), END])


@dataclass(frozen=True)
class Grams:
    """Every token of some texts with up to ``order`` - 1 tokens before it, as 64-bit hashes.

    ``keys[k]`` has the hash of the k tokens that end at each place. The beginning of a
    text stands at place 0; runs may start with it, but by itself it is no token.
    """

    place: np.ndarray  # where each token stands in its text
    keys: dict[int, np.ndarray]
    _distinct: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    @classmethod
    def of(cls, texts: list[np.ndarray], order: int) -> Grams:
        words = np.concatenate(texts)
        sizes = np.array([len(t) for t in texts])
        keys = {1: words}
        for k in range(2, order + 1):
            keys[k] = mix(np.roll(keys[k - 1], 1) * _ODD + words)
        return cls(np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes), keys)

    def whole(self, k: int) -> np.ndarray:
        """Where ``k`` tokens end that all belong to one text."""
        return self.place >= max(k - 1, 1)

    def distinct(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The different hashes of ``k`` tokens in order, and which of them ends at each place."""
        if k not in self._distinct:
            order = np.argsort(self.keys[k])
            keys = self.keys[k][order]
            new = np.concatenate([[True], keys[1:] != keys[:-1]])
            which = np.empty(len(keys), np.int32)
            which[order] = np.cumsum(new, dtype=np.int32) - 1
            self._distinct[k] = keys[new], which
        return self._distinct[k]

    def added_up(self, k: int, values: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The different runs of ``k`` tokens and the sums of what ``values`` have where each ends, unless the last sum is 0."""
        keys, which = self.distinct(k)
        sums = np.stack([np.bincount(which, v, len(keys)) for v in values])
        kept = sums[-1] > 0
        return keys[kept], sums[:, kept]


def _pack(values: np.ndarray) -> bytes:
    """Numbers byte place by byte place, so that compression sees how alike those are; their size comes first."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(data: bytes, kind: str) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd")
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).reshape(-1)


def _tallies(kind: str, keys: np.ndarray, sums: np.ndarray, bits: int) -> Iterator[tuple]:
    """Rows of ``_TALLIES``, one for each part of the key space."""
    part = (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
    edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    for a, b in zip(edges, edges[1:], strict=False):
        yield kind, int(part[a]), _pack(np.diff(keys[a:b], prepend=np.uint64(0))), _pack(sums[:, a:b].reshape(-1))


def _merged(rows: pd.DataFrame, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of several tallies in order, and their sums, one row per column of numbers of type ``kind``."""
    keys = [np.cumsum(_unpack(k, "uint64"), dtype=np.uint64) for k in rows["keys"]]
    sums = np.concatenate([_unpack(s, kind).reshape(-1, len(k)) for k, s in zip(keys, rows["sums"], strict=True)], axis=1)
    keys = np.concatenate(keys)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    whole = np.int64 if kind == COUNTED else np.float64
    sums = np.stack([np.add.reduceat(v[order], first, dtype=whole) if len(first) else v for v in sums])
    return keys[first], np.rint(sums).astype(np.int64)


def _count_of_counts(counts: np.ndarray) -> list[int]:
    """How many keys there are, the sum of their counts, and how many were counted 1, 2, 3 and 4 times."""
    return [len(counts), int(counts.sum()), *(int((counts == n).sum()) for n in range(1, 5))]


def _discounts(facts: np.ndarray) -> np.ndarray:
    """What to take off counts 0, 1, 2 and above, by the modified Kneser-Ney estimate."""
    _, _, *n = np.maximum(facts, 0).astype(float)
    share = n[0] / max(n[0] + 2 * n[1], 1)
    fall = [c - (c + 1) * share * n[c] / n[c - 1] if n[c - 1] else 0.5 for c in (1, 2, 3)]
    return np.array([0.0, *(np.clip(f, 0.1, 0.95 * c) for c, f in zip((1, 2, 3), fall, strict=True))])


_COLUMNS = {"count": ("n",), "lead": ("n",), "context": ("once", "twice", "more", "total")}
#: Lets Spark remove the shuffle files of a finished step before the next one writes its own.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class LanguageModel:
    """Counts in mapped tables, with the few numbers that hold for the whole corpus.

    Tables are named by what they hold and for how many tokens in a row:
    count-k, how often they occur; lead-k, how many different tokens precede them
    (how often they occur, if they begin a text); context-k, by all but the last of
    them: last tokens that count once, twice, more often, and the sum of their counts.
    Of leads and contexts only sums above 1 are stored, since what occurs has 1 at least.
    """

    order: int
    folder: str
    bits: int
    totals: dict[str, list[int]]

    def table(self, kind: str, k: int) -> PackedTable:
        return PackedTable(f"{self.folder}/{kind}-{k}", self.bits, _COLUMNS[kind])

    def counts(self, grams: Grams, k: int) -> np.ndarray:
        keys, which = grams.distinct(k)
        return self.table("count", k).find(keys)[0][which]

    def weights(self, grams: Grams, k: int, counts: np.ndarray) -> np.ndarray:
        """What the estimate counts: occurrences of the longest, different tokens before all others."""
        if k == self.order:
            return counts
        keys, which = grams.distinct(k)
        return np.maximum(self.table("lead", k).find(keys)[0][which], counts > 0)

    def contexts(self, grams: Grams, k: int) -> np.ndarray:
        """What is stored of the ``k`` - 1 tokens before each place."""
        keys, which = grams.distinct(k - 1)
        return self.table("context", k).find(keys)[:, np.roll(which, 1)]

    def score(self, texts: list[str]) -> pd.DataFrame:
        """n_tokens, n_known, base_score and score of each text."""
        rows = [tokens(t) for t in texts]
        sizes = np.array([len(r) for r in rows])
        starts = np.cumsum(sizes) - sizes  # the beginnings of texts, which count for nothing
        grams, totals = Grams.of(rows, self.order), self.totals
        number, n_words = totals["count-1"][:2]
        counts = self.counts(grams, 1)
        found = counts > 0
        base = np.log10(counts + 1.0) - np.log10(n_words + number + 1)

        # A word in a new context is as likely as it is to follow new words at all;
        # what discounts free there goes evenly to all words, unknown ones too.
        kinds, every, once, twice = totals["lead-1"][:4]
        off = _discounts(np.array(totals["lead-1"]))
        freed = off[1] * once + off[2] * twice + off[3] * (kinds - once - twice)
        lead, every = self.weights(grams, 1, counts), max(every, 1)
        chance = (lead - off[np.minimum(lead, 3)]) / every + (freed / every if kinds else 1) / (number + 1)

        for k in range(2, self.order + 1):
            once, twice, more, every = self.contexts(grams, k)
            stored = every > 0
            known = grams.whole(k) & (stored | np.roll(counts > 0, 1))
            counts = self.counts(grams, k)
            seen = self.weights(grams, k, counts)
            off = _discounts(np.array(totals[f"{'count' if k == self.order else 'lead'}-{k}"]))
            total = np.maximum(every, 1)
            freed = np.where(stored, off[1] * once + off[2] * twice + off[3] * more, off[1])
            chance = np.where(known, (seen - off[np.minimum(seen, 3)] + freed * chance) / total, chance)
        base[starts], chance[starts], found[starts] = 0, 1, False
        return pd.DataFrame({
            "n_tokens": sizes - 1, "n_known": np.add.reduceat(found.astype(np.int64), starts),
            "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(np.log10(chance), starts)})

    def score_column(self, text: Column) -> Column:
        """struct(n_tokens, n_known, base_score, score) of a text column; null texts count as empty."""
        model = self

        @F.pandas_udf("n_tokens bigint, n_known bigint, base_score double, score double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                room = np.cumsum(texts.str.len().to_numpy()) // (6 * SCORED)
                yield pd.concat([model.score(part.tolist()) for _, part in texts.groupby(room)] or [
                    pd.DataFrame(columns=["n_tokens", "n_known", "base_score", "score"])], ignore_index=True)
        return scored(F.coalesce(text, F.lit("")))


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """A session setting that holds for a while."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def fit(docs: DataFrame, *, order: int = 3, id_col: str = "doc_id", text_col: str = "text") -> LanguageModel:
    """Count all runs of up to ``order`` tokens, at least 2, and save them as sorted hash arrays.

    The texts are read four times: for how often each run occurs (twice, the longest by themselves), for how many
    tokens precede it, and for what follows each context. In the later two
    every occurrence of a run that occurs n times adds 1/n, so each run adds one.

    Tasks add up their sums before anything moves and send each part of the
    hash space as one packed row; whoever merges a part saves its arrays to the
    shared folder, from where workers map them. Runs are parted by the hash of
    all their tokens, so the followers of a frequent word are spread over all parts.
    No texts give a model to which every word is equally unlikely.
    """
    if order < 2:
        raise ValueError("order must be 2 or more")
    texts = id_and_text(docs, id_col, text_col).select("text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, min(20, int(np.ceil(np.log2(max(1, size) / 6 / FILE_ROWS)))))  # about one new run in 6 bytes
    model = LanguageModel(order, work_dir(docs.sparkSession, "language_model"), bits, {})

    def occurrences(grams: Grams, lengths: range = range(1, order)) -> Iterator[tuple]:
        for k in lengths:
            keys = np.sort(grams.keys[k][grams.whole(k)])
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
            yield f"count-{k}", keys[first], np.diff(first, append=len(keys)).astype(COUNTED)[None]

    def longest(grams: Grams) -> Iterator[tuple]:
        return occurrences(grams, range(order, order + 1))

    def leads(grams: Grams) -> Iterator[tuple]:
        for k in range(1, order):
            share = np.where(grams.whole(k + 1), 1 / np.maximum(model.counts(grams, k + 1), 1), 1)
            yield f"lead-{k}", *grams.added_up(k, [share * grams.whole(k)])

    def contexts(grams: Grams) -> Iterator[tuple]:
        for k in range(2, order + 1):
            counts = model.counts(grams, k)
            n, share = model.weights(grams, k, counts), grams.whole(k) / np.maximum(counts, 1)
            yield f"context-{k}", *grams.added_up(k - 1, (np.roll(v * share, -1) for v in (n == 1, n == 2, n > 2, n)))

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        name, part = rows["kind"].iloc[0], int(rows["part"].iloc[0])
        kind, k = name.split("-")
        keys, sums = _merged(rows, COUNTED if kind == "count" else SHARED)
        facts = _count_of_counts(sums[-1])
        if kind != "count":
            stored = (sums[-1] > 1) | (keys == BEGIN[0])
            keys, sums = keys[stored], sums[:, stored]
        model.table(kind, int(k)).save(part, keys, sums)
        return pd.DataFrame({"kind": [name], "facts": [facts]})

    with _setting(docs.sparkSession, _CLEANUP, "true"):
        for step in (occurrences, longest, leads, contexts):
            def tally(batches: Iterator[pa.RecordBatch], step: Callable = step) -> Iterator[pa.RecordBatch]:
                def flush() -> Iterator[pa.RecordBatch]:
                    for kind, keys, sums in step(Grams.of(waiting, order)):
                        rows = list(_tallies(kind, keys, sums, bits))
                        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)

                schema = pa.schema([("kind", pa.string()), ("part", pa.int32()), ("keys", pa.binary()), ("sums", pa.binary())])
                waiting, n = [], 0
                for batch in batches:
                    for text in batch["text"]:
                        waiting.append(tokens(text.as_py()))
                        n += len(waiting[-1])
                        if n > TALLY:
                            yield from flush()
                            waiting, n = [], 0
                if waiting:
                    yield from flush()

            merged = (texts.mapInArrow(tally, _TALLIES).groupBy("kind", "part")
                      .applyInPandas(merge, "kind string, facts array<bigint>"))
            for r in (merged.select("kind", F.posexplode("facts").alias("place", "n")).groupBy("kind", "place")
                      .agg(F.sum("n").alias("n")).collect()):
                model.totals.setdefault(r.kind, [0] * 6)[r.place] = r.n
    for kind in ("count-1", *(f"lead-{k}" for k in range(1, order)), f"count-{order}"):
        model.totals.setdefault(kind, [0] * 6)
    return model
