"""Shared array helpers: whole texts as UTF-8 buffers, split and hashed without a Python loop per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pitchline.sources.tables import read_table

#: Texts are worked on in runs of whole rows of about this many bytes, which bounds the arrays made from them.
RUN_BYTES = 2 << 20

_SPACE, _WORD, _SYMBOL = 0, 1, 2
_KIND = np.full(256, _SYMBOL, np.uint8)
_KIND[list(b" \t\n\r\x0b\x0c")] = _SPACE
_KIND[[b for b in range(256) if b >= 128 or chr(b).isalnum()]] = _WORD
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_seeded = np.random.default_rng(20240229)
_BYTE_KEYS = _seeded.integers(1, 2**63, 256, dtype=np.uint64)
_PLACE_KEYS = _seeded.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_PAIR_KEY = np.uint64(0x9E3779B97F4A7C15)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def runs(texts: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole rows: (first row, their UTF-8 bytes, the rows' offsets into them). Null texts are empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + run_bytes, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def hashed_tokens(data: np.ndarray, offsets: np.ndarray, fold: bool = True,
                  symbols: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all tokens of a run, and where each row's tokens begin (one more entry at the end).

    A token is a run of letters and digits (any non-ASCII byte counts as a
    letter) or a run of other visible characters; ``fold`` ignores ASCII case.
    Without ``symbols`` only the former count.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    data = _LOWER[data] if fold else data
    kind = _KIND[data]
    edge = np.ones(n + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=edge[1:n])
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    starts = edges[:-1]
    place = np.arange(n) - np.repeat(starts, np.diff(edges))
    hashes = np.add.reduceat(_BYTE_KEYS[data] * _PLACE_KEYS[place & 255], starts)
    seen = kind[starts] != _SPACE if symbols else kind[starts] == _WORD
    hashes, starts = hashes[seen], starts[seen]
    return hashes ^ (hashes >> np.uint64(31)), np.searchsorted(starts, offsets)


def hashed_pairs(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of neighbouring tokens of the same row, and the row bounds of these pairs."""
    if len(hashes) < 2:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    inside = np.ones(len(hashes), bool)
    inside[bounds[1:][np.diff(bounds) > 0] - 1] = False
    pairs = (hashes[:-1] * _PAIR_KEY + hashes[1:])[inside[:-1]] * _PAIR_KEY
    return pairs, np.concatenate([[0], np.cumsum(inside)])[bounds]


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each row's values; rows without values give 0."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]
