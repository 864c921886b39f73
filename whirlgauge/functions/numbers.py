"""Numeric parsing and validation for string and numeric columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal notation, NaN or Infinity, with optional ASCII whitespace. A plain cast would also accept 1d, 0x1p3 and inf.
NUMBER_PATTERN = r"\s*+(?:[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|(?i:infinity))|(?i:nan))\s*+"


def is_number(text: Column) -> Column:
    return text.rlike(rf"\A{NUMBER_PATTERN}\z")


def parse_field(text: Column) -> Column:
    """Parse a number, optionally in one pair of double quotes, to the nearest double; null for any other text."""
    return F.when(
        text.rlike(rf'\A("?+){NUMBER_PATTERN}\1\z'),
        F.replace(text, F.lit('"')).cast("double"),
    )


def finite_or_null(name: str) -> str:
    """Build SQL that nulls out non-finite values. Spark orders NaN above infinity, so one comparison excludes both."""
    return f"if(abs({name}) < double('inf'), {name}, NULL)"


def all_finite(array_expr: str) -> str:
    """Build SQL that checks an array is non-empty and all finite. The NaN lookup also rejects null elements."""
    no_nan_or_null = f"array_contains({array_expr}, float('nan')) IS FALSE"
    return f"(({no_nan_or_null}) AND greatest(array_max({array_expr}), -array_min({array_expr})) < double('inf')) IS TRUE"
