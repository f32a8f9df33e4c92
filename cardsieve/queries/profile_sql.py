"""DuckDB SQL equivalents of the exact queries in :mod:`cardsieve.queries.profile`."""

from cardsieve.queries.profile import DESCRIPTIVE_COLUMNS
from cardsieve.queries.shared_sql import cells, divide_half_even, column_list
from cardsieve.schema import EXPORT_COLUMNS, FEATURES, NUMERIC_COLUMNS

_TEXT_COLUMNS = [name for name in EXPORT_COLUMNS if name not in NUMERIC_COLUMNS]
_SUMMARY_AGGREGATES = """count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
    max(x) AS max_value"""

PROFILE_TRANSACTIONS = f"""
SELECT column_name, count(*) AS n_rows,
    100 * count(*) FILTER (value IS NULL OR isnan(value)) / count(*) AS null_pct, {_SUMMARY_AGGREGATES}
FROM (
    SELECT *, if(isfinite(value), value, NULL) AS x
    FROM {cells("card_transactions", NUMERIC_COLUMNS, "DOUBLE")})
GROUP BY column_name
UNION ALL BY NAME
SELECT column_name, count(*) AS n_rows, 100 * (count(*) - count(value)) / count(*) AS null_pct,
    count(value) AS n, count(DISTINCT value) AS n_unique,
    first(value ORDER BY freq DESC, value) AS top_value, nullif(max(freq), 0) AS top_freq
FROM (
    SELECT *, count(value) OVER (PARTITION BY column_name, value) AS freq
    FROM {cells("card_transactions", _TEXT_COLUMNS, "VARCHAR")})
GROUP BY column_name
"""

FRAUD_RATE = f"""
SELECT count(*) FILTER (is_fraud = 1) AS n_fraud, count(*) FILTER (is_fraud = 0) AS n_not_fraud,
    count(*) - n_fraud - n_not_fraud AS n_other,
    {divide_half_even("100 * n_fraud", "n_fraud + n_not_fraud", 2)} AS fraud_pct
FROM card_transactions
"""

DISTINCT_IDS_BY_CLASS = """
SELECT DISTINCT row_id, if(is_fraud = 1, 'Fraud', 'Not Fraud') AS class_name
FROM card_transactions WHERE is_fraud IN (0, 1)
"""

CLASS_DISTRIBUTION = f"""
WITH classes AS (SELECT class_name, count(*) AS n FROM ({DISTINCT_IDS_BY_CLASS}) GROUP BY ALL)
SELECT *, {divide_half_even("100 * n", "(SELECT sum(n) FROM classes)", 1)} AS share_pct,
    (row_number() OVER (ORDER BY n DESC, class_name))::INT AS class_rank
FROM classes
"""

FIRST_TRAINING_ROWS = f"""
SELECT (row_number() OVER (ORDER BY row_id))::INT AS row_no, {column_list(FEATURES)}, is_fraud
FROM card_transactions QUALIFY row_no <= 5000
"""

DESCRIBE_FEATURES_BY_CLASS = f"""
SELECT is_fraud, column_name AS feature, {_SUMMARY_AGGREGATES}
FROM (
    SELECT *, if(isfinite(value), value, NULL) AS x
    FROM {cells("card_transactions", FEATURES, "DOUBLE", "is_fraud")})
WHERE is_fraud IN (0, 1) GROUP BY ALL
"""

RANK_TEXT_VALUES = f"""
SELECT column_name, value, count(*) AS n, n / sum(n) OVER (PARTITION BY column_name) AS share,
    row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS value_rank
FROM {cells("card_transactions", DESCRIPTIVE_COLUMNS, "VARCHAR")}
WHERE value IS NOT NULL GROUP BY column_name, value
"""

FRAUD_RATE_BY_SEGMENT = """
SELECT grouping(category, state, gender)::INT AS rolled_up, category, state, gender,
    count(*) AS payments, count(*) FILTER (is_fraud = 1) AS frauds,
    100 * frauds / payments AS fraud_pct,
    coalesce(sum(amt) FILTER (is_fraud = 1 AND isfinite(amt)), 0) AS fraud_amt
FROM card_transactions WHERE is_fraud IN (0, 1)
GROUP BY CUBE (category, state, gender) HAVING payments > 0
"""

FRAUD_MAP_CELLS = """
SELECT try_cast(floor(merch_lat) AS INT) AS cell_lat,
    try_cast(floor(merch_long) AS INT) AS cell_long,
    count(*) AS payments, count(*) FILTER (is_fraud = 1) AS frauds,
    count(DISTINCT cc_num) FILTER (is_fraud = 1) AS fraud_cards,
    100 * frauds / payments AS fraud_pct
FROM card_transactions
WHERE is_fraud IN (0, 1) AND isfinite(merch_lat) AND isfinite(merch_long)
    AND abs(merch_lat) <= 90 AND abs(merch_long) <= 180
GROUP BY cell_lat, cell_long
"""
