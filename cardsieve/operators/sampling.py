"""Stratified splits and samples with exact quotas.

Rows are sampled by hashing the seed with their unique ``row_id``, so results are deterministic
across storage layouts and task retries. Each class's cutoff is the hash whose rank in the class
matches its quota. Rows are then compared with the cutoff without being shuffled.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from cardsieve.operators.class_balance import class_sizes
from cardsieve.operators.joins import broadcast_summary, null_safe_join
from cardsieve.operators.ordering import (
    RANGE_BUCKET,
    order_statistics,
    choose_bucket_bits,
)
from cardsieve.schema import LABEL, ROW_ID
from cardsieve.sources.scratch import materialize, materialize_summary

SPLIT_SEED = 42
TEST_FRACTION = Fraction(1, 5)


def _sampling_hash_expr(seed: int) -> str:
    """Build the seeded row hash. It is one-to-one on a 64-bit value, so ids never collide."""
    return f"xxhash64({seed}L, bigint({ROW_ID}))"


def class_lookup_expr(values_by_label: Mapping[int, int | None]) -> str:
    """Build a SQL expression that maps each row's class label to its integer value."""
    legit_value, fraud_value = (
        "NULL" if values_by_label.get(label) is None else values_by_label[label]
        for label in (0, 1)
    )
    return f"bigint(if({LABEL} = 1, {fraud_value}, {legit_value}))"


def _hashes_at_positions(
    df: DataFrame, row_count: int, seed: int, positions: Mapping[str, str]
) -> DataFrame:
    """Return each label's hashes at sorted positions, bucketing by their uniform high bits."""
    shift = 64 - choose_bucket_bits(df, row_count)
    bucketed_df = df.selectExpr(
        LABEL,
        f"{_sampling_hash_expr(seed)} AS value",
        f"shiftright({_sampling_hash_expr(seed)}, {shift}) AS {RANGE_BUCKET}",
    )
    return order_statistics(bucketed_df, [LABEL], positions)


def allocate_class_quotas(
    sizes: Mapping[int, int], fraction: Fraction
) -> dict[int, int]:
    """Allocate ``fraction`` of all rows, rounded up, by largest remainder; ties favour fraud."""
    total = sum(sizes.values())
    sample_size = math.ceil(total * fraction)
    exact_quotas = {
        label: Fraction(sample_size * size, total or 1) for label, size in sizes.items()
    }
    quotas = {label: math.floor(quota) for label, quota in exact_quotas.items()}
    by_remainder = sorted(
        exact_quotas, key=lambda label: (exact_quotas[label] % 1, label), reverse=True
    )
    for label in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


@dataclass(frozen=True)
class Split:
    """A train/test split: the source table, the test-set SQL predicate and the class sizes."""

    source: DataFrame
    held_out: str
    train_sizes: dict[int, int]
    test_sizes: dict[int, int]

    @property
    def rows(self) -> DataFrame:
        """All rows, with a ``subset`` column set to ``train`` or ``test``."""
        return self.source.selectExpr(
            "*", f"if({self.held_out}, 'test', 'train') AS subset"
        )

    @property
    def counts(self) -> dict[str, int]:
        """Row and fraud counts for the train and test sets."""
        return {
            "train_rows": sum(self.train_sizes.values()),
            "train_frauds": self.train_sizes[1],
            "test_rows": sum(self.test_sizes.values()),
            "test_frauds": self.test_sizes[1],
        }

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("subset = 'train'").drop("subset")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("subset = 'test'").drop("subset")


def split_train_test(
    df: DataFrame, test_fraction: Fraction = TEST_FRACTION, seed: int = SPLIT_SEED
) -> Split:
    """Hold out exactly ``test_fraction`` of the labelled rows, stratified by class."""
    sizes = class_sizes(df)
    quotas = allocate_class_quotas(sizes, test_fraction)
    cutoffs_df = _hashes_at_positions(
        df, sum(sizes.values()), seed, {"cut": f"{class_lookup_expr(quotas)} - 1"}
    )
    cutoffs = {row[LABEL]: row.cut for row in cutoffs_df.collect()}
    train_sizes = {label: size - quotas[label] for label, size in sizes.items()}
    return Split(
        df,
        f"{_sampling_hash_expr(seed)} <= {class_lookup_expr(cutoffs)}",
        train_sizes,
        quotas,
    )


def cross_validation_splits(
    df: DataFrame, num_folds: int, seed: int = SPLIT_SEED
) -> list[Split]:
    """Return stratified k-fold splits, assigning each class's remainder to the first folds."""
    sizes = class_sizes(df)
    fold_starts = {
        f"fold_{k}": f"{k} * (n div {num_folds}) + least({k}, n % {num_folds})"
        for k in range(1, num_folds)
    }
    cutoff_rows = _hashes_at_positions(
        df, sum(sizes.values()), seed, fold_starts
    ).collect()
    fold_expr = " + ".join(
        f"if({_sampling_hash_expr(seed)} >= {class_lookup_expr({row[LABEL]: row[fold_name] for row in cutoff_rows})}, 1, 0)"
        for fold_name in fold_starts
    )

    def build_split(k: int) -> Split:
        test_sizes = {
            label: size // num_folds + (k < size % num_folds)
            for label, size in sizes.items()
        }
        train_sizes = {label: size - test_sizes[label] for label, size in sizes.items()}
        return Split(df, f"{fold_expr} = {k}", train_sizes, test_sizes)

    return [build_split(k) for k in range(num_folds)]


def stratified_sample(
    df: DataFrame, fraction: Fraction, seed: int = SPLIT_SEED
) -> DataFrame:
    """Sample exactly ``fraction`` of each label's rows, rounded up, including null labels."""
    last_position_expr = f"(n * {fraction.numerator} - 1) div {fraction.denominator}"
    cutoffs_df = materialize_summary(
        _hashes_at_positions(df, df.count(), seed, {"_cut": last_position_expr})
    )
    joined_df = null_safe_join(df, broadcast_summary(cutoffs_df), [LABEL])
    return joined_df.filter(f"{_sampling_hash_expr(seed)} <= _cut").drop("_cut")


def ensure_unique_row_ids(df: DataFrame) -> DataFrame:
    """Return ``df`` if ``row_id`` is unique and non-null; otherwise materialize it with new ids.

    Reading several exports together usually produces duplicate index values.
    """
    if df.selectExpr(f"count(*) = count(DISTINCT {ROW_ID})").first()[0]:
        return df
    return materialize(
        df.selectExpr(
            f"monotonically_increasing_id() AS {ROW_ID}", f"* EXCEPT ({ROW_ID})"
        )
    )
