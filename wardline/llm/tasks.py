"""Utilities for operators that run Python inside Spark tasks."""

from __future__ import annotations

import math
import os
import zipfile
from collections.abc import Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession

_LIBRARY_ROOT = Path(__file__).resolve().parents[1]
_shipped_contexts = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per SparkContext, so it does not need to be installed there.

    If the library was loaded from an archive, it has already been distributed via `--py-files`.
    """
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _shipped_contexts or not _LIBRARY_ROOT.is_dir():
            return
        path = os.path.join(
            SparkFiles.getRootDirectory(), f"{_LIBRARY_ROOT.name}-modules.zip"
        )
        with zipfile.ZipFile(path, "w") as archive:
            for module in sorted(_LIBRARY_ROOT.rglob("*.py")):
                archive.writestr(
                    zipfile.ZipInfo(
                        module.relative_to(_LIBRARY_ROOT.parent).as_posix()
                    ),
                    module.read_bytes(),
                )
        sc.addPyFile(path)
        _shipped_contexts.add(sc)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the `len(values) + 1` offsets that delimit them."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack the rows of `values` between each pair of consecutive `bounds` into one binary value."""
    offsets = (
        np.asarray(bounds, np.int64) * values.itemsize * math.prod(values.shape[1:])
    )
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(values).ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def split_batches(
    batches: Iterator[pa.RecordBatch],
    column: str,
    max_bytes: int,
    max_rows: int = 10_000,
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most `max_rows` rows and `max_bytes` bytes in `column`.

    A value larger than `max_bytes` is yielded as a single-row batch.
    """
    for batch in batches:
        _, offsets = flatten_bytes(batch[column])
        start = 0
        while start < len(batch):
            rows_within_limit = (
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right"))
                - 1
                - start
            )
            n_rows = min(max(rows_within_limit, 1), max_rows)
            yield batch.slice(start, n_rows)
            start += n_rows
