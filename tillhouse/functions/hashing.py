"""Row fingerprints and hash-based pseudorandom values that are deterministic across task retries."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, as_column


def fingerprint(exprs: Iterable[str], separator: str = "") -> Column:
    """Return the MD5 hash of columns or SQL expressions concatenated as strings, treating null as an empty string.

    Stored hashes use no separator, so day 1 of month 11 collides with day 11 of month 1.
    Pass a separator when the result does not need to match stored hashes.
    """
    return F.md5(
        F.concat_ws(
            separator, *(F.expr(f"coalesce(string({expr}), '')") for expr in exprs)
        )
    )


def hash_fraction(key: ColumnOrName, seed: int) -> Column:
    """Hash the seed and key to a number in [0, 1), reproducible in any system with MD5. Return null for a null key."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), as_column(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / float(2**32)


def uniform_int(low: int, high: int, key: ColumnOrName, seed: int, salt: str) -> Column:
    """Return a pseudorandom integer from `low` to `high` inclusive. Different salts give independent values."""
    return F.pmod(F.xxhash64(F.lit(f"{seed}:{salt}"), key), F.lit(high - low + 1)) + low
