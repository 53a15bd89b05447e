"""Deterministic random sampling.

Each value is derived from a hash of a seed and a key, so it is independent of row order and
partitioning and stays the same across task retries.
"""

import itertools
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 1


def rating_hash(seed: int) -> Column:
    """Return a seeded, uniformly distributed MD5 hash of ``rating_id`` as 32 hex digits."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col("rating_id").cast("string")))


def rating_fold(n_folds: int, seed: int) -> Column:
    """Assign each rating a cross-validation fold from 0 to ``n_folds - 1``."""
    return _fold(rating_hash(seed), n_folds)


def pair_fold(n_folds: int, seed: int) -> Column:
    """Like :func:`rating_fold`, but assign all ratings of a user-item pair to the same fold."""
    return _fold(F.md5(F.concat_ws(":", F.lit(seed), "user_id", "item_id")), n_folds)


def _fold(hex_digest: Column, n_folds: int) -> Column:
    leading_digits = F.conv(F.substring(hex_digest, 1, 8), 16, 10).cast("long")
    return (leading_digits % n_folds).cast("int")


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a deterministic uniform sample between 0 and 1 for each key combination."""
    return F.xxhash64(F.lit(seed), *keys) / 2.0**64 + 0.5


def uniform_to_poisson(sample: Column) -> Column:
    """Convert a uniform sample to a Poisson count with mean 1."""
    # Beyond 17 the CDF equals 1 in double precision.
    cdf = list(
        itertools.accumulate(math.exp(-1) / math.factorial(k) for k in range(18))
    )
    count = F.when(sample <= cdf[0], 0)
    for k, probability in enumerate(cdf[1:], start=1):
        count = count.when(sample <= probability, k)
    return count.otherwise(len(cdf))
