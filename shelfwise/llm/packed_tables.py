"""Sorted hash arrays with small values in few bytes, for tables about as large as the corpus."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from shelfwise.llm.shared_files import map_array, save_array

#: Rows that a file should hold; hashes are even, so files are too.
FILE_ROWS = 2_000_000
#: A file's keys are dealt to buckets by their next bits, about so many to a bucket.
BUCKET_ROWS = 16
#: Bits of a key that are stored. Those before them follow from its file and bucket, and what is
#: left of 64 is dropped: of keys that a table lacks, one in 2 ** 36 is taken for one that it has.
STORED_BITS = 40
#: The last bits of those are kept apart, since the others nearly always tell keys of a bucket apart.
_REST_BITS = np.uint64(8)
#: Values from here on are kept in a wide table of their own, so that the many small ones take a byte each.
WIDE = 255


def _split(keys: np.ndarray, bits: int, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each key of one file, and the bits of it that are stored."""
    rest = keys << np.uint64(bits)
    return ((rest >> np.uint64(63 - bucket_bits) >> np.uint64(1)).astype(np.int64),
            (rest << np.uint64(bucket_bits)) >> np.uint64(64 - STORED_BITS))


@lru_cache(maxsize=1 << 15)
def _opened(folder: str, part: int, columns: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The arrays of a part's narrow and wide table: bucket starts, first bits, last bits and each column.

    A part is one mapped file, because a search goes through all parts, and
    opening their files anew each time would take longer than the search.
    """
    data = map_array(folder, str(part), "uint8")
    kinds = [kind for value in ("uint8", "int64") for kind in ("uint32", "uint32", "uint8", *[value] * columns)]
    sizes, at, arrays = data[:8 * len(kinds)].view(np.int64).tolist() or [0] * len(kinds), 8 * len(kinds), []
    for kind, size in zip(kinds, sizes, strict=True):
        arrays.append(data[at:at + size].view(kind))
        at += size + -size % 8
    return arrays[:3 + columns], arrays[3 + columns:]


@dataclass(frozen=True)
class PackedTable:
    """Sorted keys and their values, parted into files by the keys' top ``bits`` bits. Keys that are not stored have 0."""

    folder: str
    bits: int
    columns: tuple[str, ...]

    def save(self, part: int, keys: np.ndarray, values: np.ndarray) -> None:
        """Write the file of one part. ``keys`` ascend and ``values`` has a row for each column."""
        if not len(keys):
            return
        wide = (values >= WIDE).any(axis=0)
        narrow = np.minimum(values, WIDE).astype(np.uint8)
        narrow[:, wide] = WIDE
        arrays = [*self._arrays(keys, narrow), *self._arrays(keys[wide], values[:, wide].astype(np.int64))]
        parts = [np.array([a.nbytes for a in arrays], np.int64).view(np.uint8)]
        for array in arrays:
            parts += [np.ascontiguousarray(array).view(np.uint8), np.zeros(-array.nbytes % 8, np.uint8)]
        save_array(self.folder, str(part), np.concatenate(parts))

    def _arrays(self, keys: np.ndarray, values: np.ndarray) -> list[np.ndarray]:
        bucket_bits = (len(keys) // BUCKET_ROWS).bit_length()
        bucket, stored = _split(keys, self.bits, bucket_bits)
        start = np.searchsorted(bucket, np.arange((1 << bucket_bits) + 1)).astype(np.uint32)
        return [start, (stored >> _REST_BITS).astype(np.uint32), stored.astype(np.uint8), *values]

    def rows(self, part: int) -> int:
        """How many keys the file of a part has."""
        return len(_opened(self.folder, part, len(self.columns))[0][1])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The values of each key, one row per column. ``keys`` ascend, so that neighbours lie on the same pages."""
        parts = keys >> np.uint64(64 - self.bits) if self.bits else np.zeros(len(keys), np.uint64)
        edges = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(keys)] if len(keys) else [0]
        values = np.zeros((len(self.columns), len(keys)), np.int64)
        for a, b in zip(edges, edges[1:], strict=False):
            few, many = _opened(self.folder, int(parts[a]), len(self.columns))
            found = self._find(few, keys[a:b])
            wide = np.flatnonzero(found[0] == WIDE)
            if len(wide):
                found[:, wide] = self._find(many, keys[a:b][wide])
            values[:, a:b] = found
        return values

    def _find(self, arrays: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
        """Halve each key's bucket until its place is left, for all keys at once."""
        start, lead, rest, *columns = arrays
        found = np.zeros((len(self.columns), len(keys)), np.int64)
        if not len(lead):
            return found
        bucket, stored = _split(keys, self.bits, (len(start) - 1).bit_length() - 1)
        wanted, last_bits = (stored >> _REST_BITS).astype(np.uint32), stored.astype(np.uint8)
        place, end = start[bucket].astype(np.int64), start[bucket + 1].astype(np.int64)
        size = end - place
        while size.any():  # the place lies in the ``size`` rows from here, or after them
            half = size >> 1
            before = (size > 0) & (lead[np.minimum(place + half, len(lead) - 1)] < wanted)
            place += (half + 1) * before
            size = np.where(before, size - half - 1, half)
        hit = np.flatnonzero((place < end) & (lead[np.minimum(place, len(lead) - 1)] == wanted))
        while len(hit):
            at = place[hit]
            same = rest[at] == last_bits[hit]
            for row, column in zip(found, columns, strict=True):
                row[hit[same]] = column[at[same]]
            hit = hit[~same]  # the next row may begin with the same bits
            place[hit] += 1
            hit = hit[place[hit] < end[hit]]
            hit = hit[lead[place[hit]] == wanted[hit]]
        return found
