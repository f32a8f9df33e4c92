"""Profiling job: exploratory summary statistics for a training file."""

from pyspark.sql import DataFrame

from cardsieve.operators.class_balance import fraud_share
from cardsieve.operators.columns import lowercase_columns
from cardsieve.operators.profiling import profile, table_shape
from cardsieve.session import map_concurrently
from cardsieve.sources.scratch import scratch_scope
from cardsieve.sources.tables import write_table

_REPORTS = {"profile": profile, "shape": table_shape, "class_balance": fraud_share}


def write_profile(payments: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write the tables ``profile``, ``shape`` and ``class_balance``, and return them by name."""
    spark = payments.sparkSession
    df = lowercase_columns(payments)
    with scratch_scope():
        report_dfs = map_concurrently(
            spark,
            lambda name: write_table(_REPORTS[name](df), f"{output_dir}/{name}"),
            _REPORTS,
        )
    return dict(zip(_REPORTS, report_dfs))
