"""Numpy arrays as files in the shared folder, written by tasks and memory-mapped by workers."""

from __future__ import annotations

import io
import os
import re
import tempfile
import uuid
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
from pyarrow import Codec, fs


def _place(uri: str) -> tuple[fs.FileSystem, str]:
    if re.match(r"file:|/", uri):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", uri)
    return fs.FileSystem.from_uri(uri)


def save_array(folder: str, array: np.ndarray) -> str:
    """Writes ``array`` under a new name and returns its path.

    A repeated task writes another file; the one whose name is returned counts.
    """
    uri = f"{folder}/{uuid.uuid4().hex}.npy"
    store, path = _place(uri)
    store.create_dir(os.path.dirname(path), recursive=True)
    content = io.BytesIO()
    np.save(content, array)
    with store.open_output_stream(path) as out:
        out.write(content.getbuffer())
    return uri


@lru_cache(maxsize=16384)
def open_array(uri: str) -> np.ndarray:
    """The array, memory-mapped.  From a store that isn't mounted, the file is copied once."""
    store, path = _place(uri)
    if not isinstance(store, fs.LocalFileSystem):
        local = os.path.join(tempfile.mkdtemp(prefix="arrays-"), os.path.basename(path))
        fs.copy_files(path, local, store, fs.LocalFileSystem())
        path = local
    array = np.load(path, mmap_mode="r") if os.path.getsize(path) else np.zeros(0)
    return array


def save_keys(folder: str, keys: np.ndarray) -> list[str]:
    """Writes sorted, different 64-bit keys in little more than half their size.

    Keys with the same upper half lie together, so only their lower halves are written one by one.
    """
    upper, starts = np.unique(keys >> np.uint64(32), return_index=True)
    return [save_array(folder, np.stack([upper.astype(np.int64), starts])), save_array(folder, keys.astype(np.uint32))]


def find_keys(files: Sequence[str], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of ``wanted`` stands among the keys of :func:`save_keys`, and whether it does."""
    (upper, starts), lower = (np.asarray(open_array(f)) for f in files)
    if not len(lower):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    high, low = (wanted >> np.uint64(32)).astype(np.int64), wanted.astype(np.uint32)
    group = np.minimum(np.searchsorted(upper, high), len(upper) - 1)
    at, left = starts[group], np.diff(starts, append=len(lower))[group]
    # A binary search of all at once, each in its own group.
    for _ in range(int(left.max(initial=1) - 1).bit_length()):
        half = left >> 1
        at += half * (lower[at + half] <= low)
        left -= half
    return at, (upper[group] == high) & (lower[at] == low)


def save_counts(folder: str, counts: np.ndarray) -> list[str]:
    """Writes counts as single bytes; the few that don't fit are listed with their places."""
    counts = counts.ravel()
    large = np.flatnonzero(counts >= 255)
    return [save_array(folder, np.minimum(counts, 255).astype(np.uint8)), save_array(folder, np.stack([large, counts[large].astype(np.int64)]))]


def counts_at(files: Sequence[str], places: np.ndarray) -> np.ndarray:
    """The counts of :func:`save_counts` at ``places``."""
    small, (large, values) = (np.asarray(open_array(f)) for f in files)
    counts = small[places].astype(np.int64)
    more = counts == 255
    counts[more] = values[np.searchsorted(large, places[more])]
    return counts


def pack(*columns: np.ndarray) -> bytes:
    """Compresses unsigned 32-bit columns of one length; bytes of equal weight lie together."""
    planes = [np.ascontiguousarray(c.astype("<u4").view(np.uint8).reshape(-1, 4).T) for c in columns]
    content = b"".join(p.tobytes() for p in planes)
    return len(content).to_bytes(8, "little") + Codec("zstd", 1).compress(content, asbytes=True)


def unpack(packed: bytes, columns: int) -> list[np.ndarray]:
    content = Codec("zstd").decompress(packed[8:], int.from_bytes(packed[:8], "little"), asbytes=True)
    planes = np.frombuffer(content, np.uint8).reshape(columns, 4, -1)
    return [np.ascontiguousarray(p.T).view("<u4").ravel() for p in planes]
