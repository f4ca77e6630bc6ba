"""Removal of long passages that stand more than once in a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import cut, id_and_text
from shelfwise.llm.hash_tables import HashTable, save_table
from shelfwise.llm.hashing import Slices

#: Characters taken at a time from a very long text.
CHUNK = 1 << 20
_ONE = np.uint64(1)


@dataclass(frozen=True)
class Phrases:
    """A text's windows of ``length`` bytes, grouped by the phrase that they start in.

    A window's trigger is its smallest rolling hash of a short slice, and windows
    in a row with the same trigger form a phrase. Equal windows have equal
    triggers wherever they stand, so only phrases with a trigger in common can share windows.
    """

    slices: Slices
    start: np.ndarray     # first window of each phrase
    end: np.ndarray       # after its last window
    trigger: np.ndarray
    content: np.ndarray   # hash of all bytes that the phrase's windows cover
    inner: np.ndarray     # the trigger stands more than once in it, so windows may repeat within


def cut_phrases(data: np.ndarray, length: int) -> Phrases:
    span = 1 << max(0, (2 * length // 3).bit_length() - 1)
    slices = Slices(data)
    # The lowest bit says whether the minimum occurs more than once.
    least = slices.windows(length - span + 1) & ~_ONE
    step = 1
    while step < span:
        a, b = least[:-step], least[step:]
        least = np.minimum(a, b) | ((a ^ b) <= _ONE)
        step *= 2
    trigger = least & ~_ONE
    start = np.flatnonzero(np.concatenate([[True], trigger[1:] != trigger[:-1]])) if len(trigger) else np.zeros(0, int)
    end = np.append(start[1:], len(trigger)).astype(np.int64)[:len(start)]
    inner = np.logical_or.reduceat(least & _ONE != 0, start) if len(start) else np.zeros(0, bool)
    # One place is in at most ``span`` windows, so a longer phrase has its trigger at several, even if no window holds two.
    inner |= end - start > span
    return Phrases(slices, start, end, trigger[start], slices.of(start, end + length - 1), inner)


def _windows(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All places from each start to before its end."""
    sizes = end - start
    return np.arange(sizes.sum()) + np.repeat(start - np.cumsum(sizes) + sizes, sizes)


def _chunks(text: str, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """A text's bytes in pieces that overlap by ``length`` - 1, with where each starts."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    for at in range(0, max(1, len(data) - length + 1), CHUNK):
        yield at, data[at:at + CHUNK + length - 1]


@dataclass(frozen=True)
class RepeatIndex:
    """What repeats in a corpus: whole phrases, and windows of phrases that differ in part."""

    length: int
    phrases: HashTable
    shared: HashTable
    windows: HashTable

    def repeated(self, text: str) -> np.ndarray:
        """Bounds [start, end) of the maximal runs of bytes that a repeated window covers."""
        starts = []
        for at, data in _chunks(text, self.length):
            p = cut_phrases(data, self.length)
            whole, _ = self.phrases.find(p.content)
            part = ~whole & (p.inner | self.shared.find(p.trigger)[0])
            found = [_windows(p.start[whole], p.end[whole])]
            if part.any():
                some = _windows(p.start[part], p.end[part])
                found.append(some[self.windows.find(p.slices.of(some, some + self.length))[0]])
            starts.append(np.sort(np.concatenate(found)) + at)
        start = np.concatenate(starts)
        if not len(start):
            return np.zeros((0, 2), np.int64)
        breaks = np.flatnonzero(np.diff(start) > self.length)
        return np.c_[start[np.append(0, breaks + 1)], start[np.append(breaks, len(start) - 1)] + self.length]

    def remove(self, text: Column) -> Column:
        """struct(n_bytes, spans, kept): a text without its repeated bytes, as binary, and the
        bounds of what was taken out. Null texts count as empty."""
        index = self

        @F.arrow_udf("struct<n_bytes: bigint, spans: array<array<bigint>>, kept: binary>")
        def removed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                sizes, spans, kept = [], [], []
                for value in texts:
                    text = value.as_py()
                    data, bounds, at = text.encode("utf-8", "surrogatepass"), index.repeated(text).tolist(), 0
                    parts = []
                    for start, end in bounds:
                        parts.append(data[at:start])
                        at = end
                    sizes.append(len(data))
                    spans.append(bounds)
                    kept.append(b"".join([*parts, data[at:]]))
                yield pa.StructArray.from_arrays(
                    [pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int64()))),
                     pa.array(kept, pa.binary())], ["n_bytes", "spans", "kept"])
        return removed(F.coalesce(text, F.lit("")))


def _joined(step: Callable, rows: int = 1 << 17) -> Callable:
    """``step`` with its small batches put together, since each batch has a cost of its own."""
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in step(batches):
            waiting.append(batch)
            n += batch.num_rows
            if n >= rows:
                yield pa.concat_batches(waiting)
                waiting, n = [], 0
        if waiting:
            yield pa.concat_batches(waiting)
    return joined


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def index_repeats(docs: DataFrame, *, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> RepeatIndex:
    """Find every string of ``length`` bytes that starts at two places or more, in one text or in several.

    The corpus is parsed into phrases cut by rolling-hash triggers, and the
    dictionary of distinct phrases is counted in Spark. A phrase that stands
    twice repeats whole. Where different phrases share a trigger, a match may
    begin or end inside them: their windows are compared one by one, those of a
    repeated phrase from one document only. Everything that is shuffled is a
    hash and is added up before it moves, so a passage in a third of all texts
    is no hot key, and no text moves at all. Strings are told apart by 64-bit hashes.

    Null, empty and short texts have no such strings. Matches never cross texts.
    """
    texts = id_and_text(docs, id_col, text_col)
    texts = texts.withColumn("id", F.coalesce("id", F.lit(-1)))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch["id"], batch["text"], strict=True):
                doc = doc.as_py()
                for _, data in _chunks(text.as_py(), length):
                    if len(data) >= length:
                        p = cut_phrases(data, length)
                        n = len(p.start)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.repeat([True, False], n)), _signed(np.concatenate([p.content, p.trigger])),
                             pa.array(np.concatenate([np.full(n, doc), p.content.view(np.int64)]))],
                            names=["is_phrase", "key", "value"])

    counted = (texts.mapInArrow(_joined(parse), "is_phrase boolean, key bigint, value bigint")
               .groupBy("is_phrase", "key")
               .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("first"), F.max("value").alias("last"))
               .where("CASE WHEN is_phrase THEN n > 1 ELSE first != last END"))
    kept = cut(counted.select("is_phrase", "key", "first"))
    sizes = {r.is_phrase: r["count"] for r in kept.groupBy("is_phrase").count().collect()}
    phrases = save_table(kept.where("is_phrase"), "key", {"first": "int64"}, sizes.get(True, 0))
    shared = save_table(kept.where("NOT is_phrase"), "key", {}, sizes.get(False, 0))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch["id"], batch["text"], strict=True):
                for _, data in _chunks(text.as_py(), length):
                    p = cut_phrases(data, length)
                    twice, found = phrases.find(p.content)
                    speaks = (p.inner | shared.find(p.trigger)[0]) & (~twice | (found["first"] == doc.as_py()))
                    if speaks.any():
                        at = _windows(p.start[speaks], p.end[speaks])
                        weight = np.repeat(1 + twice[speaks], p.end[speaks] - p.start[speaks])
                        keys, place = np.unique(p.slices.of(at, at + length), return_inverse=True)
                        yield pa.RecordBatch.from_arrays(
                            [_signed(keys), pa.array(np.bincount(place, weight).astype(np.int64))], names=["key", "n"])

    repeated = cut(texts.mapInArrow(_joined(compare), "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
                    .where("n > 1").select("key"))
    return RepeatIndex(length, phrases, shared, save_table(repeated, "key", {}, repeated.count()))
