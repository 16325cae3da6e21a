"""Null handling and arithmetic. Missing values are always null: NaN and infinity become null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

# Sums within this relative tolerance differ only by floating-point error.
_RELATIVE_TOLERANCE = 1e-13


def column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning Column inputs unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that the value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def is_positive(value: Column | str) -> Column:
    """Check that the value is finite and greater than 0."""
    return (column(value) > 0) & is_finite(value)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinity with null."""
    return F.when(is_finite(value), column(value))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a group's values, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(value))


def sum_positive(value: Column | str) -> Column:
    """Sum a group's finite, positive values."""
    return total(F.when(is_positive(value), column(value)))


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Compute the weighted mean of a group's non-null values."""
    value, weight = column(value), column(weight)
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def collect_ordered_list(name: str, by: str) -> Column:
    """Collect a column's values into an array ordered by `by`. For small groups only."""
    return F.sort_array(F.collect_list(F.struct(by, name)))[name]


def array_sum(values: Column | str) -> Column:
    """Sum the elements of a numeric array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def relative_deviation(value: Column | str, baseline: Column | str) -> Column:
    """Return the absolute relative deviation from `baseline`, or null if `baseline` is 0."""
    return F.abs(F.try_divide(column(value) - column(baseline), baseline))


def shortfall(expected: Column | str, actual: Column | str) -> Column:
    """Return `expected - actual`, treating rounding error from summation order as exactly 0."""
    diff = column(expected) - column(actual)
    return F.when(F.abs(diff) <= F.abs(actual) * _RELATIVE_TOLERANCE, 0.0).otherwise(
        diff
    )


def all_not_null(*names: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this supports predicate pushdown."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in names))


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check that the regular expression matches the entire string."""
    return column(text).rlike(rf"\A(?:{pattern})\z")


def parse_as(text: Column | str, pattern: str, data_type: str) -> Column:
    """Cast text that matches `pattern`; anything else is null. A cast alone is too lenient."""
    return F.when(is_full_match(text, pattern), column(text).try_cast(data_type))


def nullify_non_finite(schema: StructType) -> dict[str, Column]:
    """Build a `withColumns` mapping that replaces non-finite values in double columns with null."""
    return {
        field.name: finite_or_null(field.name)
        for field in schema
        if field.dataType == DoubleType()
    }


def sanitize_columns(schema: StructType) -> list[Column]:
    """Return the schema's columns with empty strings and non-finite numbers replaced by null."""
    sanitized = []
    for field in schema:
        value = F.col(field.name)
        if isinstance(field.dataType, DoubleType):
            value = finite_or_null(value).alias(field.name)
        elif isinstance(field.dataType, StringType):
            value = F.when(value != "", value).alias(field.name)
        sanitized.append(value)
    return sanitized
