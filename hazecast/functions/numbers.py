"""Expressions for numeric columns that may contain null, NaN or infinite values."""

import functools
import math
import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazecast.functions.columns import ColumnOrName, as_column

MAX_FLOAT32 = 3.4e38
DOUBLE_DIGITS = 17


def is_finite(*columns: ColumnOrName) -> Column:
    """Check that none of the columns is null, NaN or infinite. Never returns null."""
    checks = (
        as_column(column).isNotNull() & (F.abs(column) < math.inf) for column in columns
    )
    return functools.reduce(operator.and_, checks)


def finite_or_null(column: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates ignore them."""
    return F.when(F.abs(column) < math.inf, as_column(column))


def to_float(column: ColumnOrName) -> Column:
    """Cast to a 32-bit float, returning null for NaN and out-of-range values."""
    return F.when(F.abs(column) <= MAX_FLOAT32, as_column(column).cast("float"))


def weighted_mean(column: ColumnOrName, weight: str = "weight") -> Column:
    """Return the group mean, weighted by the `weight` column."""
    return F.try_divide(F.sum(as_column(column) * F.col(weight)), F.sum(weight))


def has_multiple_values(column: ColumnOrName) -> Column:
    """Check whether a group has at least two distinct values. Unlike a variance check, this is exact."""
    return F.min(column) < F.max(column)


def stable_mean(column: ColumnOrName) -> Column:
    """Return the group mean, avoiding floating-point error when all values are equal."""
    return F.when(has_multiple_values(column), F.avg(column)).otherwise(F.min(column))


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the group's Pearson correlation over rows where both columns are finite, or null if either is constant."""
    both_finite = is_finite(x, y)
    x = F.when(both_finite, as_column(x))
    y = F.when(both_finite, as_column(y))
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        has_multiple_values(x) & has_multiple_values(y), clamp_correlation(correlation)
    )


def clamp_correlation(correlation: Column) -> Column:
    """Clamp a correlation to [-1, 1] to guard against floating-point error."""
    return F.when(F.abs(correlation) > 1, F.signum(correlation)).otherwise(correlation)


def format_plain_decimal(column: ColumnOrName) -> Column:
    """Format a finite double as the shortest decimal string that round-trips, without scientific notation."""
    number = as_column(column)
    text = number.cast("string")
    return (
        F.when(number == 0, "0.0")
        .when(~text.contains("E"), text)
        .otherwise(_format_without_exponent(number))
    )


def _format_without_exponent(number: Column) -> Column:
    magnitude = F.abs(number)
    candidates = F.transform(
        F.sequence(F.lit(0), F.lit(DOUBLE_DIGITS - 1)),
        lambda precision: F.printf(F.format_string("%%.%de", precision), magnitude),
    )
    exact_matches = F.filter(
        candidates, lambda candidate: candidate.cast("double") == magnitude
    )
    sign = F.when(number < 0, "-").otherwise("")
    return F.concat(sign, F.get(F.transform(exact_matches, _shift_decimal_point), 0))


def _shift_decimal_point(scientific_text: Column) -> Column:
    digits = F.translate(F.substring_index(scientific_text, "e", 1), ".", "")
    decimal_pos = F.substring_index(scientific_text, "e", -1).try_cast("int") + 1
    padded = F.concat(
        F.repeat(F.lit("0"), 1 - decimal_pos),
        digits,
        F.repeat(F.lit("0"), decimal_pos + 1 - F.length(digits)),
    )
    return F.overlay(padded, F.lit("."), F.greatest(decimal_pos, F.lit(1)) + 1, 0)
