"""Arithmetic and parsing expressions that return null instead of failing on invalid values."""

_DECIMAL_PATTERN = r"^\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+$"


def is_finite(value: str) -> str:
    """Check that the value is not null, NaN or infinite. Spark sorts NaN above infinity."""
    return f"({value} IS NOT NULL AND abs(double({value})) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null, preserving the data type."""
    return f"CASE WHEN abs(double({value})) < double('inf') THEN {value} END"


def finite_sum(value: str, condition: str = "true") -> str:
    """Sum the finite values that meet the condition, returning 0 if there are none."""
    return f"coalesce(sum(CASE WHEN {condition} AND {is_finite(value)} THEN {value} END), 0D)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide, returning 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def rounded_ratio(numerator: str, denominator: str, places: int) -> str:
    """Divide two counts and round half to even at ``places``; return null for a zero denominator.

    Decimal division detects exact ties that floating-point division could miss.
    """
    decimal_ratio = f"try_divide(CAST({numerator} AS decimal(19, 0)), CAST({denominator} AS decimal(19, 0)))"
    return f"double(bround({decimal_ratio}, {places}))"


def floor_div(value: str, divisor: int) -> str:
    """Floor-divide an integer, with exact results over the full 64-bit range."""
    return f"({value} div {divisor} - if({value} % {divisor} < 0, 1, 0))"


def parse_or_null(text: str, data_type: str) -> str:
    """Parse text as a string, bigint or double, returning null if it is invalid.

    A bigint must be in integer notation, and a double must be a finite decimal number.
    """
    if data_type == "string":
        return text
    if data_type == "bigint":
        return f"try_cast({text} AS bigint)"
    number = f"try_cast(CASE WHEN {text} RLIKE r'{_DECIMAL_PATTERN}' THEN {text} END AS double)"
    # An overflow to infinity becomes NaN here. Unlike a conditional, this lets Spark parse once.
    return f"nanvl({number} + 0D * {number}, NULL)"
