"""Arrays in the cluster's shared folder: written by the driver or by tasks, memory-mapped by workers."""

from __future__ import annotations

import tempfile
import uuid
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
from pyarrow import fs


def _at(uri: str) -> tuple[fs.FileSystem, str]:
    parts = urlparse(uri)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), parts.path
    return fs.FileSystem.from_uri(uri)


def save_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write raw values under ``folder``. The file appears whole or not at all, so a
    task that runs twice leaves the same file."""
    store, base = _at(folder)
    store.create_dir(base, recursive=True)
    part = f"{base}/.{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(np.ascontiguousarray(values).data.cast("B") if values.size else b"")
    store.move(part, f"{base}/{name}")


@lru_cache(maxsize=4096)
def map_array(folder: str, name: str, dtype: str) -> np.ndarray:
    """The values of a saved array, read from disk as they are touched.

    A worker maps a file of a mounted folder as it is. From an object store it
    first copies the file to a nameless local one, which goes with the worker.
    """
    store, base = _at(folder)
    path = f"{base}/{name}"
    if not store.get_file_info(path).size:
        return np.zeros(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.asarray(np.memmap(path, dtype=dtype, mode="r"))
    with tempfile.TemporaryFile() as local:
        with store.open_input_stream(path) as source:
            while block := source.read(1 << 22):
                local.write(block)
        local.flush()
        return np.asarray(np.memmap(local, dtype=dtype, mode="r"))
