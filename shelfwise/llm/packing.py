"""Packing documents into training sequences with as few gaps as possible."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.bpe import read_tokenizer
from shelfwise.llm.common import cut, id_and_text

#: Words that a worker remembers between texts before it starts afresh.
REMEMBERED = 1_000_000
#: Texts encoded together.
TEXTS = 1024
#: The units that merges stay within, in a word of lower case: endings, letters, single digits and runs of marks.
_UNITS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
#: Latin-1 characters that every part of the tokenizer takes one by one and as Python does:
#: all but rare white space, raised digits and fractions.
_PLAIN = bytes(b for b in range(256) if not (0x1C <= b <= 0x1F or b in b"\x85\xa0\xb2\xb3\xb9\xbc\xbd\xbe"))
Runs = list[tuple[int, list[tuple[int, int]]]]


def _is_plain(text: str) -> bool:
    """Whether a text can do without the tokenizers library: it holds only plain characters and no added token."""
    try:
        return not text.encode("latin-1").translate(None, _PLAIN) and "<|" not in text
    except UnicodeEncodeError:
        return False


class WordTokenizer:
    """Token ids of texts, for a byte-level BPE with word ends that folds case and drops white space.

    What stands between white space encodes by itself, so each distinct word is encoded once. Words
    of plain texts are cut into units, and the merges of many units are done at once. Those of other texts
    go to the tokenizers library.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker per core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.merges = read_tokenizer(path)
        self.known: dict[str | bytes, bytes] = {}  # plain words as text, others as bytes

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers."""
        words = [t.lower().split() if _is_plain(t) else t.encode("utf-8").split() for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = set().union(*words).difference(self.known)
        self._merge([w for w in new if isinstance(w, str)])
        self._ask_library([w for w in new if isinstance(w, bytes)])
        return [b"".join(map(self.known.__getitem__, w)) for w in words]

    def _merge(self, words: list[str]) -> None:
        cut = list(map(_UNITS.findall, words))
        units = list(set().union(*cut))
        spelled = [u.encode("utf-8") for u in units]
        found = self.merges.unit_ids(spelled)
        ids = dict(zip(units, map(found.__getitem__, spelled), strict=True))
        self.known.update(zip(words, [b"".join(map(ids.__getitem__, c)) for c in cut], strict=True))

    def _ask_library(self, words: list[bytes]) -> None:
        found = self.library.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        self.known.update((w, array("I", e.ids).tobytes()) for w, e in zip(words, found, strict=True))


@lru_cache(maxsize=1)
def _tokenizer(name: str) -> WordTokenizer:
    """One per worker process, with the words it has seen."""
    return WordTokenizer(SparkFiles.get(name))


def token_pieces(docs: DataFrame, tokenizer_path: str, *, capacity: int, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): every document as token ids and ``end_id``,
    cut into pieces of ``capacity`` tokens if it is longer.

    The tokenizer must drop white space. Null and empty texts are ``end_id``
    alone. Repeated rows give repeated pieces.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name, end = tokenizer_path.rpartition("/")[2], np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                some = batch.slice(at, TEXTS)
                rows = [(i, n, start // 4, len(part) // 4, zlib.crc32(part))
                        for i, ids in zip(some["id"].to_pylist(), _tokenizer(name).encode(some["text"].to_pylist()), strict=True)
                        for ids in [memoryview(ids + end)]
                        for n, start in enumerate(range(0, len(ids), 4 * capacity))
                        for part in [ids[start:start + 4 * capacity]]]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return id_and_text(docs, id_col, text_col).mapInArrow(
        pieces, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def _reduce(counts: np.ndarray, capacity: int) -> Runs:
    """Fix the bins that no other choice can beat, and take their items out of ``counts``.

    From the largest item down, a set of items that holds it dominates if any
    other feasible set could be exchanged for it piece by piece: a partner that
    fills the bin exactly; the largest fitting partner where no two fit; and
    that partner too where at most two fit and it is no smaller than both together.
    """
    fixed: Runs = []
    for a in range(capacity, 0, -1):
        while counts[a]:
            counts[a] -= 1
            sizes = np.flatnonzero(counts[:capacity - a + 1])
            counts[a] += 1
            if not len(sizes):
                fixed.append((int(counts[a]), [(a, 1)]))
                counts[a] = 0
                continue
            b, room = int(sizes[-1]), capacity - a
            small = np.repeat(sizes[:3], np.minimum(counts[sizes[:3]] - (sizes[:3] == a), 3))[:3]
            one_fits = len(small) < 2 or small[:2].sum() > room
            if b < room and not one_fits:
                if len(small) > 2 and small.sum() <= room or _best_pair(sizes, counts, a, room) > b:
                    break
            # With items gone, fewer sets compete, so the choice stands for all that are left.
            times = counts[a] // 2 if a == b else min(counts[a], counts[b])
            fixed.append((int(times), [(a, 2)] if a == b else [(a, 1), (b, 1)]))
            counts[a] -= times
            counts[b] -= times
    return fixed


def _best_pair(sizes: np.ndarray, counts: np.ndarray, a: int, room: int) -> int:
    """The largest sum of two items beside ``a`` that fits into ``room``."""
    other = sizes[np.maximum(np.searchsorted(sizes, room - sizes, side="right") - 1, 0)]
    sums = sizes + other
    alone = (other == sizes) & (counts[sizes] - (sizes == a) < 2)
    return int(sums[(sums <= room) & ~alone].max(initial=0))


def _best_fit(counts: np.ndarray, capacity: int) -> Runs:
    """Best-fit decreasing, for all items of a size at once: each goes where the least room is left.
    Bins of like content stay one run."""
    rooms: list[int] = []                       # distinct rooms of open bins, in order
    open_bins: dict[int, Runs] = {}
    full: Runs = []

    def put(times: int, content: list[tuple[int, int]], room: int) -> None:
        if not room:
            full.append((times, content))
        elif times:
            if room not in open_bins:
                insort(rooms, room)
                open_bins[room] = []
            open_bins[room].append((times, content))

    for size in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[size])
        while left:
            at = bisect_left(rooms, size)
            if at < len(rooms):
                room = rooms[at]
                times, content = open_bins[room].pop()
                if not open_bins[room]:
                    del open_bins[room], rooms[at]
            else:
                room, times, content = capacity, left, []
            each = min(room // size, left)
            used = min(times, left // each)
            put(used, [*content, (size, each)], room - each * size)
            if content:
                put(times - used, content, room)
            left -= used * each
    return full + [run for runs in open_bins.values() for run in runs]


def pack_sizes(counts: np.ndarray, capacity: int) -> Runs:
    """Bins for ``counts[size]`` items of each size: (how many bins, [(size, items of it in each)])."""
    counts = np.array(counts, np.int64)
    return _reduce(counts, capacity) + _best_fit(counts, capacity)


def _places(runs: Runs) -> pd.DataFrame:
    """Per size and rank from which it holds: first sequence, items of the size in each, first offset."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for times, content in runs:
        offset = 0
        for size, each in content:
            rows.append((size, taken.get(size, 0), sequence, each, offset))
            taken[size] = taken.get(size, 0) + times * each
            offset += size * each
        sequence += times
    return pd.DataFrame(rows, columns=["size", "rank", "sequence", "each", "offset"], dtype="int64").sort_values(
        ["size", "rank"])


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with sequence_id and offset; no sequence holds more than ``capacity`` tokens.

    What can be packed depends on the lengths alone, and there are at most
    ``capacity`` of those. So the driver packs a histogram, whatever the size of
    the corpus: it fixes dominating sets of lengths (Martello and Toth's
    reduction) and best-fits the rest. Each piece then finds its place by its
    length and its rank among the pieces of that length. Ranks are counted per
    partition and length, so a length that a third of all pieces share is no hot key.
    """
    rows = cut(pieces)
    histogram = np.zeros(capacity + 1, np.int64)
    for r in rows.groupBy("length").count().collect():
        histogram[r["length"]] = r["count"]
    places = _places(pack_sizes(histogram, capacity))
    span = int(histogram.max(initial=0)) + 1
    keys = (places["size"] * span + places["rank"]).to_numpy()
    first, each, offsets = (places[c].to_numpy() for c in ("sequence", "each", "offset"))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (length * span + rank).to_numpy(), side="right") - 1
        nth = rank.to_numpy() - (keys[at] - length.to_numpy() * span)
        return pd.DataFrame({"sequence_id": first[at] + nth // each[at],
                             "offset": offsets[at] + nth % each[at] * length.to_numpy()})

    part = rows.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row"))
    sizes = rows.groupBy(F.spark_partition_id().alias("_part"), "length").count()
    before = sizes.select("_part", "length", (F.sum("count").over(Window.partitionBy("length").orderBy("_part"))
                                              - F.col("count")).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_part", "length").orderBy("_row")) - 1
    return (part.withColumn("_within", within).join(before, ["_part", "length"])
            .withColumn("_at", place(F.col("length"), F.col("_before") + F.col("_within")))
            .select(*pieces.columns, "_at.sequence_id", "_at.offset"))
