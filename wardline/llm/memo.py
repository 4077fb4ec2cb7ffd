"""Vectorized memoization of an expensive function over batches of short byte strings."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardline.llm.tasks import flatten_bytes

# Average bytes reserved per entry. Including its offsets and two hash slots, an entry takes 56 bytes.
KEY_BYTES, VALUE_BYTES = 12, 20

# Tabulation hashing table: a random number for each byte value at each of 64 positions.
_NOISE = np.random.RandomState(0).randint(1 << 32, size=64 << 8, dtype=np.uint32)


def _hash_keys(keys: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(keys)
    positions = np.arange(len(data), dtype=np.uint32) - np.repeat(
        offsets[:-1].astype(np.uint32), np.diff(offsets)
    )
    return np.add.reduceat(
        _NOISE[(positions & 63) << 8 | data], offsets[:-1], dtype=np.uint32
    )


class _BinaryBuffer:
    """An append-only binary column with a fixed capacity. Row 0 is an empty sentinel."""

    def __init__(self, rows: int, bytes_per_row: int):
        self._data = np.zeros(rows * bytes_per_row, np.uint8)
        self._offsets = np.zeros(rows + 2, np.int32)
        self.size = 1

    def take(self, rows: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self.size, buffers).take(rows)

    def extend(self, values: pa.Array) -> bool:
        """Append the values if they fit, and return whether they were appended."""
        data, offsets = flatten_bytes(values)
        used_bytes = int(self._offsets[self.size])
        if used_bytes + len(data) > len(self._data) or self.size + len(offsets) > len(
            self._offsets
        ):
            return False
        self._data[used_bytes : used_bytes + len(data)] = data
        self._offsets[self.size : self.size + len(offsets)] = used_bytes + offsets
        self.size += len(values)
        return True


class BoundedCache:
    """A cache of up to `max_entries` results for keys of up to `max_key_bytes` bytes, cleared when full.

    Flat arrays use a third of the memory of a dict, and a cached key is never converted to a Python object. Hashes
    only locate an entry; the keys themselves are compared, so a collision costs time but never changes a result.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        max_entries: int,
        max_key_bytes: int,
    ):
        self._compute = compute
        self._entries = max_entries
        self._longest_key = max_key_bytes
        self._clear()

    def _clear(self) -> None:
        self._keys, self._values = _BinaryBuffer(
            self._entries, KEY_BYTES
        ), _BinaryBuffer(self._entries, VALUE_BYTES)
        self._slot_hashes, self._slot_rows = np.zeros(
            (2 * self._entries, 2), np.uint32
        ).T

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """Find the first matching or empty slot for each hash by linear probing."""
        slots = hashes % len(self._slot_rows)
        pending = np.arange(len(hashes))
        while len(pending):
            probed = slots[pending]
            pending = pending[
                (self._slot_rows[probed] > 0)
                & (self._slot_hashes[probed] != hashes[pending])
            ]
            slots[pending] = (slots[pending] + 1) % len(self._slot_rows)
        return slots

    def look_up(self, keys: pa.Array) -> pa.Array:
        """Return the binary result for each key, computing misses. `keys` must be binary, non-null and non-empty."""
        hashes = _hash_keys(keys)
        slots = self._slots(hashes)
        rows = self._slot_rows[slots]
        is_miss = pc.not_equal(self._keys.take(rows), keys)
        computed = self._compute(keys.filter(is_miss))
        values = pc.replace_with_mask(
            self._values.take(rows).cast(computed.type), is_miss, computed
        )

        should_cache = is_miss.to_numpy(False) & (
            pc.binary_length(keys).to_numpy() <= self._longest_key
        )
        first_row = self._keys.size
        if self._keys.extend(keys.filter(should_cache)) and self._values.extend(
            values.filter(should_cache)
        ):
            self._slot_hashes[slots[should_cache]] = hashes[should_cache]
            self._slot_rows[slots[should_cache]] = np.arange(first_row, self._keys.size)
        else:
            self._clear()
        return values
