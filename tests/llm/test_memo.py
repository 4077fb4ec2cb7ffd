import random

import numpy as np
import pyarrow as pa
import pytest

from wardline.llm import memo


def mirrored(keys):
    return pa.array([key[:0:-1] for key in keys.to_pylist()], pa.large_binary())


@pytest.mark.parametrize("entries", [1, 30, 1_000])
@pytest.mark.parametrize("colliding", [False, True])
def test_cache_handles_overflow_and_hash_collisions(entries, colliding, monkeypatch):
    if colliding:
        monkeypatch.setattr(memo, "_NOISE", np.ones_like(memo._NOISE))
    rng = random.Random(0)
    cache = memo.BoundedCache(mirrored, entries, 20)
    vocabulary = [rng.randbytes(rng.randint(1, 70)) for _ in range(300)]
    for _ in range(100):
        keys = pa.array(rng.choices(vocabulary, k=rng.randrange(40)), pa.binary())
        assert cache.look_up(keys) == mirrored(keys)
