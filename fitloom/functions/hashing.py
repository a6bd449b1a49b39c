"""Deterministic hashing and fold assignment based only on a row key and a seed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.names import ColumnOrName, column

DEFAULT_SEED = 42


def digest(key: ColumnOrName, seed: int = DEFAULT_SEED) -> Column:
    """Return the MD5 digest of ``<seed>:<key>`` as a 32-character hex string."""
    return F.md5(F.concat(F.lit(f"{seed}:"), column(key).cast("string")))


def assign_fold(key: ColumnOrName, n_folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Assign a cross-validation fold in ``[0, n_folds)`` using the digest's first 32 bits."""
    hash_prefix = F.conv(F.substring(digest(key, seed), 1, 8), 16, 10).cast("bigint")
    return (hash_prefix % n_folds).cast("int")
