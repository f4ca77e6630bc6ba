"""Tables keyed by 64-bit hashes: written by Spark tasks as sorted arrays, looked up by workers."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.shared_files import map_array, save_array
from shelfwise.session import work_dir

#: Rows that a file should hold; hashes are even, so files are too.
FILE_ROWS = 2_000_000


@dataclass(frozen=True)
class HashTable:
    """Sorted keys and their values, parted by the keys' top ``bits`` bits."""

    folder: str
    bits: int
    values: dict[str, str]  # name -> numpy type

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Whether the table has each key, and the key's values, 0 if it has not."""
        order = np.argsort(keys)  # in order, neighbours lie on the same pages
        ordered = keys[order]
        found, values = np.zeros(len(keys), bool), {n: np.zeros(len(keys), t) for n, t in self.values.items()}
        parts = ordered >> np.uint64(64 - self.bits) if self.bits else np.zeros(len(keys), np.uint64)
        edges = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(keys)] if len(keys) else [0]
        for a, b in zip(edges, edges[1:], strict=False):
            table = map_array(self.folder, f"{int(parts[a])}-key", "uint64")
            if not len(table):
                continue
            at = np.minimum(np.searchsorted(table, ordered[a:b]), len(table) - 1)
            hit = table[at] == ordered[a:b]
            found[order[a:b]] = hit
            for name, kind in self.values.items():
                column = map_array(self.folder, f"{int(parts[a])}-{name}", kind)
                values[name][order[a:b][hit]] = column[at[hit]]
        return found, values


def save_table(rows: DataFrame, key: str, values: dict[str, str], expected: int) -> HashTable:
    """Write ``rows``, one per key, to the cluster's shared folder.

    ``expected`` is about how many rows there are; it sets the number of files,
    not what they hold. Each file is written by one task, whole or not at all.
    """
    bits = max(0, min(20, int(np.ceil(np.log2(max(1, expected) / FILE_ROWS)))))
    table = HashTable(work_dir(rows.sparkSession, "hash_table") + uuid.uuid4().hex[:4], bits, values)

    def save(part: pd.DataFrame) -> pd.DataFrame:
        keys = part[key].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        name = int(keys[0] >> np.uint64(64 - bits)) if bits else 0
        for value, kind in values.items():
            save_array(table.folder, f"{name}-{value}", part[value].to_numpy()[order].astype(kind))
        save_array(table.folder, f"{name}-key", keys[order])
        return pd.DataFrame({"rows": [len(part)]})

    part = F.shiftrightunsigned(key, 64 - bits) if bits else F.lit(0)
    (rows.select(key, *values).groupBy(part.alias("part")).applyInPandas(save, "rows bigint")
     .agg(F.sum("rows")).collect())
    return table


