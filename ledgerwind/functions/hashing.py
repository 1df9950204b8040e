"""Buckets and random draws that depend on a row's key alone, so that a retried task repeats them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(key: Column, buckets: int) -> Column:
    """The first 32 bits of the MD5 digest of the key's text, modulo ``buckets``. Any tool can repeat it."""
    prefix = F.substring(F.md5(key.cast("string")), 1, 8)
    return (F.conv(prefix, 16, 10).cast("bigint") % buckets).cast("int")


def uniform_draw(key: Column, seed: Column) -> Column:
    """A number in [0, 1) that is independent between keys and between seeds."""
    # Hashing the seed first keeps neighbouring seeds from giving related draws.
    bits = F.xxhash64(F.xxhash64(seed.cast("bigint")), key)
    return F.shiftrightunsigned(bits, 11) / float(1 << 53)
