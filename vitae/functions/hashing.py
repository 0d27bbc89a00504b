"""MinHash values computed from item text alone.

``h_i(x)`` is the integer written by the first 15 hexadecimal digits of
``md5("<i>:<x>")``. Hashing the text (not a vocabulary index) makes a
signature independent of row order and partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitae.functions._col import as_col

NUM_HASHES = 5


def minhash_value(i: int, item) -> Column:
    """``h_i`` of one item as BIGINT."""
    digest = F.md5(F.concat(F.lit(f"{i}:"), as_col(item)))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def minhash_signature(items, num_hashes: int = NUM_HASHES) -> Column:
    """Array of ``num_hashes`` minima of ``h_i`` over a non-empty item array."""
    items = as_col(items)

    def hash_with(i):
        # transform() treats a two-argument lambda as (element, index), so
        # the hash number is bound by this closure instead.
        return lambda x: minhash_value(i, x)

    return F.array(*[F.array_min(F.transform(items, hash_with(i))) for i in range(num_hashes)])
