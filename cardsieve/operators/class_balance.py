"""Class counts and fraud rates for labelled data: overall, by segment and by location."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cardsieve.functions.numbers import finite_sum, rounded_ratio
from cardsieve.functions.sql_text import aliased_columns, quoted
from cardsieve.operators.columns import filter_labelled
from cardsieve.schema import CLASS_NAMES, LABEL, ROW_ID

_FRAUD_PCT = "100 * frauds / payments AS fraud_pct"


def class_sizes(rows: DataFrame) -> dict[int, int]:
    """Count the legitimate (0) and fraudulent (1) rows."""
    return dict(
        enumerate(
            rows.selectExpr(f"count_if({LABEL} = 0)", f"count_if({LABEL} = 1)").first()
        )
    )


def fraud_share(rows: DataFrame) -> DataFrame:
    """Return one row with fraud, non-fraud and other label counts, plus the fraud percentage."""
    counts_df = rows.selectExpr(
        f"count_if({LABEL} = 1) AS n_fraud",
        f"count_if({LABEL} = 0) AS n_not_fraud",
        f"count(*) - count_if({LABEL} IN (0, 1)) AS n_other",
    )
    fraud_pct_expr = rounded_ratio("100 * n_fraud", "n_fraud + n_not_fraud", places=2)
    return counts_df.selectExpr("*", f"{fraud_pct_expr} AS fraud_pct")


def class_members(rows: DataFrame, unique_index: bool = False) -> DataFrame:
    """Return the distinct row ID and ``class_name`` pairs of the labelled rows.

    Set ``unique_index`` if row IDs are already unique, to skip the deduplication shuffle.
    """
    when_clauses = " ".join(
        f"WHEN {label} THEN '{name}'" for label, name in CLASS_NAMES.items()
    )
    members_df = filter_labelled(rows).selectExpr(
        ROW_ID, f"CASE {LABEL} {when_clauses} END AS class_name"
    )
    return members_df if unique_index else members_df.distinct()


def class_shares(members_df: DataFrame) -> DataFrame:
    """Compute each class's count, percentage and rank from :func:`class_members` output."""
    counts_df = members_df.groupBy("class_name").agg(*aliased_columns(n="count(*)"))
    return counts_df.selectExpr(
        "*",
        f"{rounded_ratio('100 * n', 'sum(n) OVER ()', places=1)} AS share_pct",
        "row_number() OVER (ORDER BY n DESC, class_name) AS class_rank",
    )


def fraud_by_segment(rows: DataFrame, segment_columns: Sequence[str]) -> DataFrame:
    """Aggregate fraud counts and amounts for every subset of the segment columns.

    ``rolled_up`` is a bitmask of the ungrouped columns, with the last column as the lowest bit.
    Payments are pre-aggregated before the cube so they are not replicated per grouping set.
    """
    aggregations = aliased_columns(
        payments="count(*)",
        frauds=f"sum({LABEL})",
        amount=finite_sum("amt", f"{LABEL} = 1"),
    )
    preaggregated_df = (
        filter_labelled(rows).groupBy(*segment_columns).agg(*aggregations)
    )
    subtotals_df = preaggregated_df.cube(*segment_columns).agg(
        *aliased_columns(
            rolled_up="int(grouping_id())",
            payments="sum(payments)",
            frauds="sum(frauds)",
            fraud_amt="sum(amount)",
        )
    )
    return subtotals_df.selectExpr(
        "rolled_up",
        *map(quoted, segment_columns),
        "payments",
        "frauds",
        _FRAUD_PCT,
        "fraud_amt",
    )


def fraud_by_location(rows: DataFrame) -> DataFrame:
    """Count payments, frauds and defrauded cards on a one-degree grid of merchant locations."""
    valid_coords_df = filter_labelled(rows).filter(
        "merch_lat BETWEEN -90 AND 90 AND merch_long BETWEEN -180 AND 180"
    )
    gridded_df = valid_coords_df.selectExpr(
        "int(floor(merch_lat)) AS cell_lat",
        "int(floor(merch_long)) AS cell_long",
        f"CASE WHEN {LABEL} = 1 THEN cc_num END AS fraud_card",
        LABEL,
    )
    aggregations = aliased_columns(
        payments="count(*)",
        frauds=f"sum({LABEL})",
        fraud_cards="count(DISTINCT fraud_card)",
    )
    return (
        gridded_df.groupBy("cell_lat", "cell_long")
        .agg(*aggregations)
        .selectExpr("*", _FRAUD_PCT)
    )
