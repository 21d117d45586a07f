"""Deterministic hashing and pseudo-random draws.

Experiment statistics must not depend on how Spark partitions the data or on
the run, so every random number is a pure function of a key:

* ``hash_bucket``: XXH64 with seed 0 of the user id written as a 4-byte
  little-endian integer, read unsigned, modulo the bucket count.
* ``uniform32``: the first 8 hex digits of md5 of a ':'-joined text key, read
  as an unsigned 32-bit integer.
* ``poisson1_weight``: a Poisson(1) count obtained by inverting the
  distribution function at a ``uniform32`` draw.
"""

from __future__ import annotations

from decimal import Decimal, getcontext
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's xxhash64 uses seed 42 and feeds each argument's hash into the next as
# its seed.  This long hashes to 0 under seed 42, so putting it first makes the
# next argument hashed with seed 0, the standard XXH64 seed.
SEED_ZERO_PREFIX = -365884300664092260

TWO_POW_32 = 1 << 32
TWO_POW_64 = 1 << 64


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def xxh64_int32(col: str | Column) -> Column:
    """Signed 64-bit XXH64 (seed 0) of the value as a 4-byte integer."""
    return F.xxhash64(F.lit(SEED_ZERO_PREFIX).cast("long"), _col(col).cast("int"))


def unsigned_mod(h: Column, n: int) -> Column:
    """``h`` read as an unsigned 64-bit number, modulo ``n``."""
    wrap = TWO_POW_64 % n
    return F.pmod(F.pmod(h, F.lit(n).cast("long")) + F.when(h < 0, F.lit(wrap)).otherwise(F.lit(0)),
                  F.lit(n).cast("long")).cast("int")


def hash_bucket(col: str | Column = "user_id", n: int = 50) -> Column:
    """Bucket 0..n-1 of an id; depends on the id alone."""
    return unsigned_mod(xxh64_int32(col), n)


def uniform32_hex(*parts: str | Column) -> Column:
    """The first 8 hex digits of md5 of the parts joined by ':'.

    md5 digests are lower-case and fixed-width, so these strings sort exactly
    as the numbers they spell; comparisons and orderings can skip the
    conversion to an integer, about a third of the cost of a draw.
    """
    cols = [p if isinstance(p, Column) else F.lit(p) for p in parts]
    key = F.concat_ws(":", *[c.cast("string") for c in cols])
    return F.substring(F.md5(key), 1, 8)


def uniform32(*parts: str | Column) -> Column:
    """Unsigned 32-bit integer from md5 of the parts joined by ':'."""
    return F.conv(uniform32_hex(*parts), 16, 10).cast("long")


def hex32(value: Column) -> Column:
    """An integer below 2^32 as 8 lower-case hex digits, comparable with ``uniform32_hex``."""
    return F.lpad(F.lower(F.hex(value.cast("long"))), 8, "0")


@lru_cache(maxsize=None)
def poisson1_thresholds(max_k: int = 11) -> tuple[int, ...]:
    """floor(F(k) * 2^32) for k = 0..max_k, F the Poisson(1) distribution function.

    Computed with 60-digit decimals so the integer thresholds are exact.
    """
    getcontext().prec = 60
    e_inv = Decimal(-1).exp()
    out, term, total = [], Decimal(1), Decimal(0)
    for k in range(max_k + 1):
        if k > 0:
            term = term / k
        total += term
        out.append(int((e_inv * total * TWO_POW_32).to_integral_value(rounding="ROUND_FLOOR")))
    return tuple(out)


def poisson1_weight(x: Column, max_k: int = 11) -> Column:
    """Smallest k in 0..max_k with x < floor(F(k) 2^32), else max_k + 1 (x an integer draw)."""
    weight = F.lit(0)
    for t in poisson1_thresholds(max_k):
        weight = weight + F.when(x >= F.lit(t), 1).otherwise(0)
    return weight


def poisson1_weight_hex(x_hex: Column, max_k: int = 11) -> Column:
    """:func:`poisson1_weight` of a draw given as 8 hex digits."""
    weight = F.lit(0)
    for t in poisson1_thresholds(max_k):
        weight = weight + F.when(x_hex >= F.lit(f"{t:08x}"), 1).otherwise(0)
    return weight
