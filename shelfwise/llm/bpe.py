"""Byte-level BPE: encoding and decoding of whole texts with a compiled lexicon of frequent words."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import cut
from shelfwise.llm.lexicon import Lexicon, compile_lexicon
from shelfwise.session import work_dir

#: How a byte-level tokenizer cuts a text into the units that merges stay within.
#: White space is spelled out as Unicode defines it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
UNITS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
                      rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: Two white-space characters in a row: the text must then be cut by the pattern.
_RUN = re.compile(r"\s\s")
#: Marks a word that is taken as it stands; others stand for a space and the word.
_BARE = "\x01"
#: Words that a worker remembers between texts before it starts afresh.
REMEMBERED = 300_000
#: Units merged at once.
MERGED = 10_000
#: Bytes from which on a unit is merged by itself.
LONG_UNIT = 64


def words_of(text: str) -> list[str]:
    """Cut a text into words that encode independently of each other.

    A word starts at a single white-space character between others. Its space
    is left out and a line break kept, so that the words are those of
    ``frequent_words``; only the first word, which has neither, is marked.
    """
    first, *rest = text.replace("\n", " \n").split(" ")
    return [_BARE + first, *rest] if first else rest


def spelled(word: str) -> str:
    """The text that a word stands for."""
    return word[1:] if word.startswith(_BARE) else word if word.startswith("\n") else " " + word


@dataclass
class ByteBpe:
    """A byte-level BPE vocabulary. ``cuts`` are the texts of its added tokens."""

    ranks: dict[tuple[int, int], int]  # pair of ids -> its place among the merges
    merged: list[int]  # place -> id of the merged token
    byte_ids: list[int]
    last_ids: list[int]  # the same for the last byte of a unit, which some vocabularies mark
    pieces: list[bytes]  # what each id stands for
    added: dict[str, int]
    lexicon: Lexicon | None = None
    known: dict[str, bytes] = field(default_factory=dict)

    def __post_init__(self) -> None:
        pairs = np.array([(a << 32 | b, place) for (a, b), place in self.ranks.items()], np.int64).reshape(-1, 2)
        self.pair_keys, self.pair_places = pairs[np.argsort(pairs[:, 0])].T.copy()

    def merge(self, unit: bytes) -> list[int]:
        """Apply merges to one unit, the earliest-learnt first and leftmost among equals.

        Pairs wait in a heap, so a unit of any length takes little more than linear time.
        """
        ids = [self.byte_ids[b] for b in unit[:-1]] + [self.last_ids[b] for b in unit[-1:]]
        rank = self.ranks.get
        heap = [(r, i, p) for i, p in enumerate(zip(ids, ids[1:], strict=False)) if (r := rank(p)) is not None]
        heapify(heap)
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        while heap:
            r, i, pair = heappop(heap)
            j = after[i]
            if j >= len(ids) or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j], after[i] = self.merged[r], -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(ids):
                    pair = (ids[left], ids[right])
                    if (r := rank(pair)) is not None:
                        heappush(heap, (r, left, pair))
        return [i for i in ids if i >= 0]

    def merge_many(self, units: list[bytes]) -> list[bytes]:
        """``merge`` of many short units at once, as little-endian 32-bit ids: each
        round applies every unit's next merge."""
        never = len(self.merged)
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        data = np.frombuffer(b"".join(units), np.uint8)
        ids, last = np.array(self.byte_ids, np.int64)[data], np.cumsum(lengths)[lengths > 0] - 1
        ids[last] = np.array(self.last_ids, np.int64)[data[last]]
        owner = np.repeat(np.arange(len(units)), lengths)
        merged = np.array(self.merged, np.int64)

        def places(at: np.ndarray) -> np.ndarray:
            """The place of the pair that starts at each index; none across units."""
            right = np.minimum(at + 1, len(ids) - 1)
            key = ids[at] << 32 | ids[right]
            found = np.minimum(np.searchsorted(self.pair_keys, key), never - 1)
            fits = (self.pair_keys[found] == key) & (owner[at] == owner[right]) & (right > at)
            return np.where(fits, self.pair_places[found], never)

        done_ids, done_owner = [], []
        place = places(np.arange(len(ids)))
        while len(ids):
            start = np.flatnonzero(np.diff(owner, prepend=-1))
            size = np.diff(start, append=len(ids))
            best = np.minimum.reduceat(place, start)
            ended = np.repeat(best == never, size)
            if ended.any():
                done_ids.append(ids[ended])
                done_owner.append(owner[ended])
                ids, owner, place, best = ids[~ended], owner[~ended], place[~ended], best[best < never]
                continue
            hits = np.flatnonzero(place == np.repeat(best, size))
            hits = hits[np.diff(owner[hits], prepend=-1) > 0]
            ids[hits] = merged[place[hits]]
            stay = np.ones(len(ids), bool)
            stay[hits + 1] = False
            hits -= np.arange(len(hits))
            ids, owner, place = ids[stay], owner[stay], place[stay]
            place[hits] = places(hits)
            left = hits[hits > 0] - 1
            place[left] = places(left)
        if not done_ids:
            return [b""] * len(units)
        found, owner = np.concatenate(done_ids), np.concatenate(done_owner)
        data = found[np.argsort(owner, kind="stable")].astype("<i4").tobytes()
        ends = (4 * np.cumsum(np.bincount(owner, minlength=len(units)))).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def encode_plain(self, text: str) -> list[int]:
        """Ids of any text, by the pattern and the merges alone."""
        ids: list[int] = []
        for part in self._split(text):
            if part in self.added:
                ids.append(self.added[part])
            else:
                for unit in UNITS.findall(part):
                    ids += self.merge(unit.encode("utf-8", "surrogatepass"))
        return ids

    def _split(self, text: str) -> list[str]:
        if not any(a in text for a in self.added):
            return [text]
        return re.split("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")", text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers.

        Words new to this worker are looked up in the lexicon all at once; only
        those it lacks go through the merges.
        """
        plain = [_RUN.search(t) is not None or _BARE in t or any(a in t for a in self.added) for t in texts]
        parts = [[] if p else words_of(t) for p, t in zip(plain, texts, strict=True)]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        new = [w for w in set().union(*parts) if w not in known]
        if self.lexicon is not None and new:
            offsets, ids = self.lexicon.offsets, self.lexicon.ids
            for word, rank in zip(new, self.lexicon.ranks([w.encode("utf-8", "surrogatepass") for w in new]).tolist(),
                                  strict=True):
                if rank >= 0:
                    known[word] = ids[offsets[rank]:offsets[rank + 1]].tobytes()
        self.learn([w for w in new if w not in known])
        return [np.array(self.encode_plain(t), "<i4").tobytes() if p else b"".join(map(known.__getitem__, words))
                for p, t, words in zip(plain, texts, parts, strict=True)]

    def learn(self, words: list[str]) -> None:
        """Remember the ids of new words."""
        units_of = [[u.encode("utf-8", "surrogatepass") for u in UNITS.findall(spelled(w))] for w in words]
        ids = self.unit_ids({u for units in units_of for u in units})
        for word, units in zip(words, units_of, strict=True):
            self.known[word] = b"".join(map(ids.__getitem__, units))

    def unit_ids(self, units: Iterable[bytes]) -> dict[bytes, bytes]:
        """The ids of each unit, as little-endian 32-bit numbers."""
        short = [u for u in units if len(u) <= LONG_UNIT]
        ids = {u: np.array(self.merge(u), "<i4").tobytes() for u in units if len(u) > LONG_UNIT}
        for at in range(0, len(short), MERGED):
            some = short[at:at + MERGED]
            ids.update(zip(some, self.merge_many(some), strict=True))
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of some ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable
    ones stand for themselves, the others for those from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def read_tokenizer(path: str) -> ByteBpe:
    """Read a byte-level BPE vocabulary from a ``tokenizers`` JSON file."""
    with open(path, encoding="utf-8") as source:
        return parse_tokenizer(source.read())


def parse_tokenizer(document: str) -> ByteBpe:
    content = json.loads(document)
    vocabulary, characters = content["model"]["vocab"], byte_characters()
    added = {t["content"]: t["id"] for t in content["added_tokens"]}
    pieces = [b""] * (1 + max([*vocabulary.values(), *added.values()]))
    for token, i in vocabulary.items():
        pieces[i] = bytes(characters[c] for c in token) if all(c in characters for c in token) else token.encode()
    for token, i in added.items():
        pieces[i] = token.encode()
    merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
    ranks = {(vocabulary[left], vocabulary[right]): rank for rank, (left, right) in enumerate(merges)}
    to_char = {b: c for c, b in characters.items()}
    suffix = content["model"].get("end_of_word_suffix") or ""
    return ByteBpe(ranks, [vocabulary[left + right] for left, right in merges],
                   [vocabulary[to_char[b]] for b in range(256)], [vocabulary[to_char[b] + suffix] for b in range(256)],
                   pieces, added)


@lru_cache(maxsize=1)
def _worker_tokenizer(document: str) -> ByteBpe:
    """Parsed once per worker process, which keeps the words it has seen for later jobs:
    their ids depend on the vocabulary alone."""
    return parse_tokenizer(document)


@lru_cache(maxsize=1)
def _worker_lexicon(folder: str | None) -> Lexicon | None:
    return Lexicon.mapped(folder) if folder else None


def frequent_words(docs: DataFrame, text_col: str, size: int) -> DataFrame:
    """(word, n): the most frequent words of all texts that occur twice or more, at most ``size``.

    Counted over the whole corpus with map-side partial counts, so a word that
    is in every text is no hot key. The least count that keeps the list within
    ``size`` comes from a histogram of counts in steps of a few percent, so
    neither a sort of all words nor more than the list itself is needed.
    """
    words = F.split(F.replace(F.col(text_col), F.lit("\n"), F.lit(" \n")), " ")
    counts = cut(docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                 .where("n > 1").withColumn("step", F.floor(16 * F.log2("n"))))
    least = total = 0
    for row in sorted(counts.groupBy("step").count().collect(), reverse=True):
        total += row["count"]
        if total > size:
            least = row.step + 1
            break
    return counts.where(F.col("step") >= least).select("word", "n")


def _encoded(bpe: ByteBpe, texts: pa.Array) -> pa.ListArray:
    done: list[bytes] = []
    for at in range(0, len(texts), 256):
        done += bpe.encode(texts[at:at + 256].to_pylist())
    offsets = np.concatenate([[0], np.cumsum([len(d) // 4 for d in done])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(done), "<i4")))


def _decoded(bpe: ByteBpe, rows: pa.ListArray) -> pa.Array:
    return pa.array([bpe.decode(r.values.to_numpy(zero_copy_only=False).tolist() if r.is_valid else []) for r in rows],
                    pa.string())


class Codec:
    """Encodes and decodes text columns with one tokenizer file.

    ``fit`` compiles a lexicon of the corpus' most frequent words with their
    ids, at most ``lexicon_size`` of them, and saves it in the shared folder,
    from where workers map it. Without it every new word goes through the merges.
    """

    def __init__(self, tokenizer_path: str):
        with open(tokenizer_path, encoding="utf-8") as source:
            self._document = source.read()
        self._folder: str | None = None

    def fit(self, docs: DataFrame, text_col: str = "text", lexicon_size: int = 250_000) -> Codec:
        bpe = parse_tokenizer(self._document)
        words = [r.word for r in frequent_words(docs, text_col, lexicon_size).collect()
                 if _BARE not in r.word and not any(a in r.word for a in bpe.added)]
        bpe.learn(words)
        entries = [(w.encode(), np.frombuffer(bpe.known[w], "<i4").tolist()) for w in words]
        self._folder = work_dir(docs.sparkSession, "lexicon")
        compile_lexicon(entries).save(self._folder)
        return self

    def encode(self, text: Column) -> Column:
        """array<int> of ids; null texts count as empty. No tokens are added, and the
        texts of added tokens become those tokens."""
        document, folder = self._document_broadcast(), self._folder

        @F.arrow_udf("array<int>")
        def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bpe = _worker_tokenizer(document.value)
            bpe.lexicon = _worker_lexicon(folder)
            for texts in batches:
                yield _encoded(bpe, texts)
        return encoded(F.coalesce(text, F.lit("")))

    def decode(self, ids: Column) -> Column:
        """The text of an array<int> column."""
        document = self._document_broadcast()

        @F.arrow_udf("string")
        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bpe = _worker_tokenizer(document.value)
            for rows in batches:
                yield _decoded(bpe, rows)
        return decoded(ids)

    def round_trip(self, text: Column) -> Column:
        """struct(ids, text): the ids of a text column and the text decoded from them. One worker with one
        tokenizer does both, where ``encode`` and ``decode`` would keep two."""
        document, folder = self._document_broadcast(), self._folder

        @F.arrow_udf("ids array<int>, text string")
        def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bpe = _worker_tokenizer(document.value)
            bpe.lexicon = _worker_lexicon(folder)
            for texts in batches:
                ids = _encoded(bpe, texts)
                yield pa.StructArray.from_arrays([ids, _decoded(bpe, ids)], ["ids", "text"])
        return both(F.coalesce(text, F.lit("")))

    def _document_broadcast(self) -> Broadcast:
        return SparkSession.active().sparkContext.broadcast(self._document)
