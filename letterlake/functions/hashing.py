"""Key hashing and deterministic random sampling.

Each random value is a function of a seed and the row key. Unlike `rand()`, it is stable across repartitioning
and task retries.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from letterlake.functions.scalars import ColumnLike

XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def record_hash(key_cols: Sequence[str]) -> Column:
    """Return the MD5 of the key values joined by '|'. Nulls become empty strings to preserve field positions."""
    return F.md5(
        F.concat_ws(
            "|", *[F.coalesce(F.col(key).cast("string"), F.lit("")) for key in key_cols]
        )
    )


def random_bits(seed: int, namespace: str, *keys: ColumnLike) -> Column:
    """Return 64 pseudorandom bits per key. Different namespaces produce independent values."""
    return F.xxhash64(F.lit(f"{namespace}:{seed}"), *keys)


def uniform_draw(seed: int, namespace: str, *keys: ColumnLike) -> Column:
    """Return a uniform sample from the open interval (0, 1)."""
    return (
        F.shiftrightunsigned(random_bits(seed, namespace, *keys), 12) + 0.5
    ) / 2.0**52


def array_bits(salts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Compute `random_bits` in NumPy for each salt and bigint key. A salt is `random_bits` called without keys."""
    p1, p2, p3, p4, p5 = map(np.uint64, XXH64_PRIMES)
    bits = keys.view(np.uint64) * p2
    bits = (salts.view(np.uint64)[:, None] + p5 + 8) ^ (bits << 31 | bits >> 33) * p1
    bits = (bits << 27 | bits >> 37) * p1 + p4
    bits = (bits ^ bits >> 33) * p2
    bits = (bits ^ bits >> 29) * p3
    return (bits ^ bits >> 32).view(np.int64)


def array_uniform(bits: np.ndarray) -> np.ndarray:
    """Convert the output of `array_bits` to the matching `uniform_draw` values."""
    return ((bits.view(np.uint64) >> 12) + 0.5) / 2.0**52


def normal_draw(seed: int, namespace: str, *keys: ColumnLike) -> Column:
    """Return a standard normal sample using the Box-Muller transform."""
    radius = F.sqrt(-2.0 * F.log(uniform_draw(seed, f"{namespace} radius", *keys)))
    return radius * F.cos(math.tau * uniform_draw(seed, f"{namespace} angle", *keys))
