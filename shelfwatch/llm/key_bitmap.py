"""A bitmap filter on hashed join keys that lets a scan drop most rows with no match in a later join."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame

from shelfwatch.operators.key_filter import bitmap_test

# The bitmap is broadcast. It uses 64 bits per key, capped at this many words (32 MB).
MAX_WORDS = 1 << 22


def build_bitmap_filter(
    table: DataFrame, key_hash: Column
) -> Callable[[np.ndarray], np.ndarray]:
    """Return an executor-side predicate that is true for every 64-bit ``key_hash`` in the materialized ``table``.

    The false positive rate is about 1 in 64, and rises once there are more than ``MAX_WORDS`` keys.
    """
    return bitmap_test(table, key_hash, MAX_WORDS)
