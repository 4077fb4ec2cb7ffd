"""Percentages, number formatting and p-values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    java_method,
    lit,
    try_divide,
    try_multiply,
    when,
)

# Standard normal critical value for a two-sided 95% confidence interval.
Z_95 = 1.959964
# Smaller p-values are reported as 0 because doubles lose precision near underflow.
MIN_P_VALUE = 1e-300


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is 0."""
    return try_divide(try_multiply(lit(100.0), numerator), denominator)


def percent_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`, or 0 if `denominator` is 0."""
    return coalesce(percent(numerator, denominator), lit(0.0))


def format_one_decimal(number: Column | str) -> Column:
    """Format a number to one decimal place using half-even rounding."""
    return call_function("format_number", number, lit("0.0"))


def chi_square_p_value(statistic: Column, dof: Column | int) -> Column:
    """Return the upper-tail chi-square p-value for `statistic`, or 1 if `dof` is 0.

    Spark SQL has no distribution functions, so this calls the incomplete gamma function of the
    Commons Math library bundled with Spark.
    """
    dof = lit(dof)
    gamma_class = lit("org.apache.commons.math3.special.Gamma")
    upper_tail = java_method(
        gamma_class, lit("regularizedGammaQ"), dof / 2.0, statistic / 2.0
    ).cast("double")
    p_value = when(upper_tail < MIN_P_VALUE, 0.0).otherwise(upper_tail)
    return when((dof == 0) | (statistic <= 0), 1.0).when(statistic > 0, p_value)
