"""Seeded random values and digests. Both depend only on column values, so are stable across retries and repartitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
DIGEST_COLUMNS = ("digest_high", "digest_low")


def random_bits(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return 64 pseudorandom bits for the given keys. Different salts produce independent values."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)


def random_index(size: int, seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniformly distributed integer in ``[0, size)``."""
    return F.pmod(random_bits(seed, salt, *keys), F.lit(size))


def random_fraction(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    return F.shiftrightunsigned(random_bits(seed, salt, *keys), 11) / float(1 << 53)


def digest(*columns: str) -> list[Column]:
    """Return the two ``DIGEST_COLUMNS``: a 128-bit hash used in place of wide values as a sort or join key.

    Spark's hash skips nulls, so a null indicator for each column is hashed as well.
    """
    hash_inputs = [*map(F.isnull, columns), *columns]
    return [
        F.xxhash64(F.lit(name), *hash_inputs).alias(name) for name in DIGEST_COLUMNS
    ]
