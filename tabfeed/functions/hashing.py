"""Keyed pseudo-random assignment that does not depend on row order or partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_prefix(key: Column | str, seed: int | str) -> Column:
    """First 8 hex digits of the MD5 digest of the UTF-8 text ``'<seed>:' || key``."""
    key = F.col(key) if isinstance(key, str) else key
    return F.substr(F.md5(F.concat(F.lit(f"{seed}:"), key)), F.lit(1), F.lit(8))


def hash_below(key: Column | str, seed: int | str, fraction: float) -> Column:
    """True when the key's hash, read as an unsigned 32-bit number, is below ``fraction * 2^32``.

    The eight lowercase hex digits compare as text in the same order as the numbers, so
    no conversion is needed.
    """
    threshold = min(int(fraction * 2**32), 2**32)
    if threshold >= 2**32:
        return F.lit(True)
    return hash_prefix(key, seed) < F.lit(f"{threshold:08x}")


def hash_bucket(key: Column | str, seed: int | str, buckets: int) -> Column:
    """Bucket ``0 .. buckets-1`` from the key's hash, for fold assignment."""
    return (F.conv(hash_prefix(key, seed), 16, 10).cast("bigint") % F.lit(buckets)).cast("int")
