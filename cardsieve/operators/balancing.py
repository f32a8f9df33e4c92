"""Handle class imbalance with class weights or oversampling (Chawla et al., "SMOTE", 2002)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cardsieve.functions.sql_text import quoted
from cardsieve.operators.joins import broadcast_if_small
from cardsieve.operators.neighbours import NEIGHBOURS, find_nearest_neighbours
from cardsieve.operators.ordering import with_row_number
from cardsieve.operators.sampling import class_lookup_expr
from cardsieve.schema import LABEL, ROW_ID
from cardsieve.session import core_count
from cardsieve.sources.tables import create_small_dataframe

OVERSAMPLING_SEED = 50
_DRAWS_PER_TASK = 2_000_000
_PROVENANCE_TYPES = {
    "synthetic_no": "bigint",
    LABEL: "bigint",
    "parent_id": "bigint",
    "neighbour_id": "bigint",
    "gap": "double",
}


def with_class_weights(df: DataFrame, class_counts: Mapping[int, int]) -> DataFrame:
    """Add ``class_rows`` and a ``weight`` that gives each non-empty class equal total weight."""
    num_classes = sum(count > 0 for count in class_counts.values())
    with_counts_df = df.selectExpr(
        "*", f"{class_lookup_expr(class_counts)} AS class_rows"
    )
    return with_counts_df.selectExpr(
        "*",
        f"try_divide({sum(class_counts.values())}L, {num_classes} * class_rows) AS weight",
    )


def minority_label(class_counts: Mapping[int, int]) -> int:
    """Return the minority class label, or the fraud label on a tie."""
    return int(class_counts[1] <= class_counts[0])


def filter_minority_class(df: DataFrame, class_counts: Mapping[int, int]) -> DataFrame:
    """Return the rows in the minority class."""
    return df.filter(f"{LABEL} = {minority_label(class_counts)}")


def synthetic_rows_needed(class_counts: Mapping[int, int]) -> int:
    """Return the row count needed to balance the classes, or 0 with fewer than 2 minority rows."""
    minority_count, majority_count = sorted(class_counts.values())
    return majority_count - minority_count if minority_count >= 2 else 0


def synthetic_rows(
    df: DataFrame,
    columns: Sequence[str],
    class_counts: Mapping[int, int],
    seed: int = OVERSAMPLING_SEED,
    k: int = NEIGHBOURS,
) -> DataFrame:
    """Generate the SMOTE samples needed to balance the classes.

    Each sample interpolates between a minority row and one of its nearest neighbours. Every
    minority row has the same number of neighbours, so one uniform draw over the indexed pairs
    selects both endpoints. Draws hash the seed with the row number, so they are deterministic.
    """
    spark = df.sparkSession
    label = minority_label(class_counts)
    num_samples = synthetic_rows_needed(class_counts)
    if not num_samples:
        return create_small_dataframe(
            spark, [], {**_PROVENANCE_TYPES, **dict.fromkeys(columns, "double")}
        )
    k = min(k, class_counts[label] - 1)
    num_pairs = class_counts[label] * k
    pairs_df = find_nearest_neighbours(
        filter_minority_class(df, class_counts), columns, k, with_points=True
    )
    indexed_pairs_df = with_row_number(
        pairs_df, "line", [ROW_ID, "neighbour_rank"], row_count=num_pairs
    )

    num_partitions = max(core_count(spark), num_samples // _DRAWS_PER_TASK)
    draws_df = spark.range(num_samples, numPartitions=num_partitions).selectExpr(
        "id AS synthetic_no",
        f"pmod(xxhash64({seed}L, 'line', id), {num_pairs}L) AS line",
        f"shiftrightunsigned(xxhash64({seed}L, 'gap', id), 11) / {2**53}D AS gap",
    )
    return draws_df.join(
        broadcast_if_small(indexed_pairs_df, num_pairs), "line"
    ).selectExpr(
        "synthetic_no",
        f"{label}L AS {LABEL}",
        f"{ROW_ID} AS parent_id",
        "neighbour_id",
        "gap",
        *[
            f"point[{i}] + gap * (neighbour_point[{i}] - point[{i}]) AS {quoted(name)}"
            for i, name in enumerate(columns)
        ],
    )
