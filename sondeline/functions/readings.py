"""Helpers to distinguish readings from missing values: null, NaN, infinity and ``-999.25``."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    col,
    concat,
    expr,
    lit,
    try_reflect,
    when,
)

from sondeline.schema import NULL_SENTINEL, NONSTANDARD_NULL_SENTINELS


def sql_double(value: float) -> str:
    """Format a finite value as an exact SQL double literal. A bare ``2.65`` parses as a decimal."""
    return f"({float(value)!r}D)"


def is_finite(col_name: str) -> Column:
    """Return a predicate that matches finite numbers, including the null sentinel."""
    # Spark orders NaN above infinity, so these comparisons exclude it too. Both are pushed down.
    return expr(f"{col_name} > double('-inf') AND {col_name} < double('inf')")


def is_present(col_name: str) -> Column:
    """Return a predicate that matches non-missing readings, including zero."""
    return is_finite(col_name) & (col(col_name) != NULL_SENTINEL)


def is_positive(col_name: str) -> Column:
    """Return a predicate that matches finite, positive readings, as physical quantities require."""
    return expr(f"{col_name} > 0 AND {col_name} < double('inf')")


def is_plausible_reading(value: Column, is_signed: Column | bool = False) -> Column:
    """Check that a reading is positive or, for signed curves, not a nonstandard null sentinel."""
    return (value > 0) | (lit(is_signed) & ~value.isin(*NONSTANDARD_NULL_SENTINELS))


def is_comparable(col_name: str) -> Column:
    """Return a predicate that matches values comparable with a cursor: all except null and NaN."""
    return expr(f"{col_name} <= double('inf')")


def reading(col_name: str) -> Column:
    """Return the column with all missing values normalized to null."""
    is_missing = (
        f"{col_name} = {sql_double(NULL_SENTINEL)} OR abs({col_name}) >= double('inf')"
    )
    return expr(f"IF({is_missing}, NULL, {col_name})")


def non_null_bitmask(cols: Sequence[str]) -> Column:
    """Return an integer bitmask with bit i set if the i-th cleaned column is not null."""
    return expr(" | ".join(f"IF({c} IS NULL, 0, {1 << i})" for i, c in enumerate(cols)))


def positive_or_null(col_name: str) -> Column:
    """Return the column's value if it is finite and positive, otherwise null."""
    return when(is_positive(col_name), col(col_name))


def sentinel_to_null(col_name: str) -> Column:
    """Replace the null sentinel with null, preserving NaN and infinities."""
    return expr(f"nullif({col_name}, {sql_double(NULL_SENTINEL)})")


def floor_as_double(value: str) -> Column:
    """Floor a SQL expression as a double. Spark's floor returns an integer, which can overflow."""
    return expr(f"rint({value}) - int(rint({value}) > {value})")


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp ``value`` to ``[lower, upper]``, preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def two_decimals(value: Column) -> Column:
    """Format a finite double to two decimal places, rounding its exact binary value half-even."""
    # Adding zero normalizes -0.0, since the sign of a zero min or max depends on row order.
    value = value + 0.0
    # Number formats keep 17 significant digits, which is too few for large values.
    exact_str = try_reflect(lit("scala.math.BigDecimal"), lit("exact"), value)
    return (
        when(F.abs(value) < 1e12, call_function("format_number", value, lit("0.00")))
        .when(
            F.abs(value) < 1e18,
            bround(exact_str.try_cast("decimal(38, 18)"), 2).cast("string"),
        )
        .when(value.isNotNull(), concat(exact_str, lit(".00")))
    )
