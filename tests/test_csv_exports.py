"""Tests for loading CSV exports. The malformed lines are synthetic test data."""

import csv
import gzip
import io
import math
import random
import re
from cardsieve.schema import EXPORT_COLUMNS
from cardsieve.sources.csv_exports import (
    validate_lines,
    select_valid_lines,
    select_rejected_lines,
)
from tests.builders import columns, make_payment, payments
from tests.compare import assert_rows_equal, records

HEADER = "," + ",".join(EXPORT_COLUMNS[1:])


def line(row_id=1, quoting=csv.QUOTE_MINIMAL, **overrides):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="", quoting=quoting).writerow(
        [row_id, *make_payment(**overrides).values()]
    )
    return buffer.getvalue()


def run_line_checks(spark, lines):
    return validate_lines(columns(spark, file_name=["f"] * len(lines), line_text=lines))


def reference_cast(field, dtype):
    if not field or dtype == "string":
        return field or None
    if dtype == "double" and math.isfinite(float(field)):
        return float(field)
    if re.fullmatch(r"-?\d+", field) and -(2**63) <= int(field) < 2**63:
        return int(field)
    raise ValueError(field)


def test_text_round_trips_with_minimal_and_full_quoting(spark):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(' ,"\\\t#é🙂a', k=rng.randrange(6))) for _ in range(600)
    ] + ['"a' * 20_000]
    quoting_modes = (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
    lines = [
        line(row_id, quoting, street=text)
        for row_id, text in enumerate(texts)
        for quoting in quoting_modes
    ]
    expected = [
        {"file_name": "f", "row_id": row_id, **make_payment(street=text or None)}
        for row_id, text in enumerate(texts)
    ]
    assert_rows_equal(select_valid_lines(run_line_checks(spark, lines)), expected * 2)


def test_lines_are_skipped_rejected_or_loaded(spark):
    expected_rejections = {
        line()[: line().index("Quoted")] + "x": "quoting",
        line() + ",1": "field_count",
        " ": "field_count",
        line(row_id=""): "row_id",
        line(cc_num=2**63): "number",
        line(zip=1.0): "number",
        line(amt="NaN"): "number",
    }
    validated_df = run_line_checks(
        spark,
        [
            "",
            HEADER,
            HEADER.upper(),
            ',"trans_date_trans_time"',
            *expected_rejections,
            line(amt=None),
        ],
    )
    assert (
        dict(
            select_rejected_lines(validated_df).select("line_text", "reason").collect()
        )
        == expected_rejections
    )
    assert_rows_equal(
        select_valid_lines(validated_df),
        [{"file_name": "f", "row_id": 1, **make_payment(amt=None)}],
    )
