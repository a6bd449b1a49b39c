"""Train/test splits that depend only on row keys, not on row order or partitioning."""

import math
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.hashing import DEFAULT_SEED, digest

TRAIN, TEST = "train", "test"


@dataclass(frozen=True)
class Split:
    """A DataFrame whose ``side`` column marks rows as train or test, and the size of each set."""

    rows: DataFrame
    n_train: int
    n_test: int

    @classmethod
    def of(cls, df: DataFrame) -> "Split":
        """Build a split from a DataFrame's existing ``side`` column."""
        return cls(df, *df.agg(F.count_if(~is_test()), F.count_if(is_test())).first())

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(F.col("side") == TRAIN)

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(is_test())

    def with_rows(self, df: DataFrame) -> "Split":
        """Return a copy backed by ``df``, which must be a one-to-one transformation of the rows."""
        return replace(self, rows=df)


@dataclass(frozen=True)
class Holdout:
    """An exact split rule: rows with a key digest up to ``cutoff`` go to the test set."""

    key: str
    seed: int
    cutoff: str
    n_train: int
    n_test: int

    def side(self) -> Column:
        return _split_label(digest(self.key, self.seed) <= self.cutoff)


def is_test() -> Column:
    """Return a predicate that matches rows in the test set."""
    return F.col("side") == TEST


def train_test_split(
    df: DataFrame, key: str, test_size: float = 0.3, seed: int = DEFAULT_SEED
) -> Split:
    """Hold out exactly the ``ceil(test_size * n)`` rows with the smallest key digests.

    Rows are labelled without a shuffle. ``key`` must be unique for the size to be exact.
    """
    holdout = fit_holdout(df, key, test_size, seed)
    return Split(df.withColumn("side", holdout.side()), holdout.n_train, holdout.n_test)


def fit_holdout(
    df: DataFrame, key: str, test_size: float = 0.3, seed: int = DEFAULT_SEED
) -> Holdout:
    """Find the cutoff digest for the test set in two scans, without sorting the table.

    Digests are uniformly distributed, so the cutoff lies within about ``sqrt(n)`` rows of the
    ``test_size`` quantile of the hash space. The first scan counts the rows below this pivot,
    and the second examines the few rows between the pivot and the cutoff.
    """
    test_fraction = _to_fraction(test_size)
    digests = df.select(digest(key, seed).alias("digest"))
    n, n_non_null, n_below = digests.agg(
        F.count("*"),
        F.count("digest"),
        F.count_if(F.col("digest") < _digest_at_quantile(test_fraction)),
    ).first()
    if n_non_null < n:
        raise ValueError(
            f"cannot split on {key}: it is null in {n - n_non_null:,} rows"
        )
    n_test = math.ceil(test_fraction * n)
    cutoff = (
        _find_digest_at_offset(digests, n, test_fraction, n_test - n_below) if n else ""
    )
    return Holdout(key, seed, cutoff, n - n_test, n_test)


def assign_stable_split(
    key: str, test_size: float = 0.3, seed: int = DEFAULT_SEED
) -> Column:
    """Label each row train or test with test probability ``test_size``, regardless of other rows."""
    return _split_label(
        digest(key, seed) < _digest_at_quantile(_to_fraction(test_size))
    )


def _find_digest_at_offset(
    digests: DataFrame, n: int, pivot: Fraction, offset: int
) -> str:
    """Return the digest ``offset`` positions after the largest digest below the pivot."""
    value = F.col("digest")
    n_needed = offset if offset > 0 else 1 - offset
    search_width = Fraction(2 * n_needed + 64, n)
    while True:
        if offset > 0:
            low = pivot
            high = pivot + search_width
            order = value.asc()
            boundary = F.max(value)
        else:
            low = pivot - search_width
            high = pivot
            order = value.desc()
            boundary = F.min(value)
        candidates = digests.filter(
            (value >= _digest_at_quantile(low)) & (value < _digest_at_quantile(high))
        )
        n_found, result = (
            candidates.orderBy(order)
            .limit(n_needed)
            .agg(F.count("*"), boundary)
            .first()
        )
        if n_found == n_needed:
            return result
        if search_width >= 1:
            raise RuntimeError("the table changed while it was being split")
        search_width *= 8


def _digest_at_quantile(quantile: Fraction) -> str:
    """Return a string that sorts above exactly the given fraction of all possible digests."""
    return "g" if quantile >= 1 else f"{max(0, math.floor(quantile * 16**32)):032x}"


def _to_fraction(test_size: float) -> Fraction:
    """Convert ``test_size`` to an exact fraction, since 0.07 * 100 exceeds 7 in floating point."""
    if not 0 < test_size < 1:
        raise ValueError(f"test_size must lie between 0 and 1, got {test_size}")
    return Fraction(str(test_size))


def _split_label(is_held_out: Column) -> Column:
    return F.when(is_held_out, TEST).otherwise(TRAIN)
