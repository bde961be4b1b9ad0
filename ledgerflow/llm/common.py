"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources.workspace import run_dir

#: Bytes of text that a Python worker expands into numpy arrays at a time; one
#: longer text is handled alone.
SLICE_BYTES = 1 << 21

#: ASCII white space, the space first.
WHITE_SPACE = " \t\n\v\f\r"


def broadcast_if_small(df: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """``df`` with a broadcast hint if a count shows that it has at most
    ``most_rows`` rows; else unchanged, for Spark to join by a shuffle."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder for this run under the shared checkpoint folder
    and read it from there. For results with wide rows, which Parquet compresses."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, end to end, and the n + 1 offsets at
    which its texts start and end. A null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    at = at.astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def text_slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces that hold at most ``most`` bytes of ``column``
    (or one row), so that memory doesn't depend on how rows are batched."""
    for batch in batches:
        ends = np.cumsum(np.diff(utf8(batch.column(column))[1]))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values (one to one)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def simple_text(text: Column) -> Column:
    """The text in lower case with a space behind it, as :func:`simple_bytes`
    expects it; null gives a single space."""
    return F.concat(F.lower(F.coalesce(text, F.lit(""))), F.lit(" "))


_SIMPLE = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


def simple_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`utf8`, with every ASCII character that isn't a letter or digit
    replaced by a space. Characters beyond ASCII stay."""
    data, offsets = utf8(column)
    return _SIMPLE[data], offsets


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each word of texts that are separated by
    spaces, as are their words."""
    gap = np.ones(len(data) + 2, bool)
    np.equal(data, 32, out=gap[1:-1])
    starts = np.flatnonzero(gap[:-2] & ~gap[1:-1])
    ends = np.flatnonzero(~gap[1:-1] & gap[2:]) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each word."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = ends - starts
    own = np.repeat(np.arange(len(starts)), sizes)
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(own)) - first[own]
    letters = data[starts[own] + place].astype(np.uint64) + np.uint64(1)
    powers = mix64(np.arange(1, int(sizes.max()) + 1, dtype=np.uint64)) | np.uint64(1)
    return mix64(np.add.reduceat(letters * powers[place], first) + sizes.astype(np.uint64))


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of an id's text leaves ``fold`` modulo ``folds``; a null
    id is in no fold."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))
