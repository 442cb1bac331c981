"""Stable hash buckets of users."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Spark's ``xxhash64`` is XXH64 with seed 42 and chains its arguments, each
#: hash becoming the seed of the next.  This long hashes to 0 under seed 42, so
#: hashing it first makes the next argument hash with seed 0: the standard
#: seed-0 XXH64 of the value's 8 little-endian bytes.
SEED_ZERO_PREFIX = -365884300664092260

#: 2**64, the offset that turns a signed 64-bit hash into its unsigned value.
_TWO_POW_64 = 18446744073709551616


def xxh64_seed0(value: Column | str) -> Column:
    """Seed-0 XXH64 of a BIGINT column, as a signed long."""
    col = F.col(value) if isinstance(value, str) else value
    return F.xxhash64(F.lit(SEED_ZERO_PREFIX).cast("long"), col.cast("long"))


def user_bucket(user_id: Column | str, buckets: int = 50) -> Column:
    """Bucket of a user: seed-0 XXH64 of the id, read unsigned, modulo ``buckets``.

    Depends only on the id, so a user keeps the bucket in every group, run and
    partitioning.
    """
    h = xxh64_seed0(user_id)
    unsigned_shift = _TWO_POW_64 % buckets
    signed_mod = F.pmod(h, F.lit(buckets).cast("long"))
    fixed = F.when(h < 0, signed_mod + unsigned_shift).otherwise(signed_mod)
    return F.pmod(fixed, F.lit(buckets).cast("long")).cast("int")
