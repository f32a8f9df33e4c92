"""DuckDB SQL equivalents of the exact queries in :mod:`cardsieve.queries.preparation`."""

from cardsieve.queries.shared_sql import USABLE_PAYMENTS, cells
from cardsieve.schema import FEATURES

FIT_FEATURE_SCALER = f"""
SELECT column_name AS feature, (list_position({list(FEATURES)}, column_name) - 1)::INT AS input_pos,
    count(*) AS n, avg(value) AS mean, if(min(value) = max(value), 0, stddev_pop(value)) AS std,
    if(std = 0, 1, std) AS scale
FROM {cells(USABLE_PAYMENTS, FEATURES, "DOUBLE")} GROUP BY column_name
"""

_Z_COLUMNS = ", ".join(
    f"""coalesce(("{name}"::DOUBLE - avg("{name}"::DOUBLE) OVER ())
        / nullif(stddev_pop("{name}"::DOUBLE) OVER (), 0), 0) AS z_{name}"""
    for name in FEATURES
)
STANDARDIZE_FEATURES = f"SELECT row_id, is_fraud, {_Z_COLUMNS} FROM {USABLE_PAYMENTS}"

_SQUARED_DISTANCE = " + ".join(f"pow(a.z_{name} - b.z_{name}, 2)" for name in FEATURES)
MINORITY_NEIGHBOURS = f"""
WITH standardized AS MATERIALIZED ({STANDARDIZE_FEATURES}),
minority AS (FROM standardized
    WHERE is_fraud = (SELECT (avg(is_fraud) <= 0.5)::INT FROM standardized)),
pairs AS (
    SELECT a.row_id, b.row_id AS neighbour_id, sqrt({_SQUARED_DISTANCE}) AS distance
    FROM minority a JOIN minority b ON a.row_id != b.row_id)
SELECT row_id,
    (row_number() OVER (PARTITION BY row_id ORDER BY round(distance, 9), neighbour_id))::INT
        AS neighbour_rank,
    neighbour_id, distance
FROM pairs QUALIFY neighbour_rank <= 5
"""

BALANCED_CLASS_WEIGHTS = f"""
SELECT row_id, is_fraud, count(*) OVER (PARTITION BY is_fraud) AS class_rows,
    count(*) OVER () / (count(DISTINCT is_fraud) OVER () * class_rows) AS weight
FROM {USABLE_PAYMENTS}
"""
