"""Numeric expressions for missing values and ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def present_sql(column: str) -> str:
    """Build SQL that casts a numeric column to double and replaces NaN with null.

    Spark sorts NaN above every number, so an unguarded ``NaN >= 30`` would be true.
    """
    return f"nanvl(CAST(`{column}` AS DOUBLE), NULL)"


def is_present(column: str) -> Column:
    """Cast a column to double and replace NaN with null (the Column version of ``present_sql``)."""
    return F.expr(present_sql(column))


def is_finite_sql(value: str) -> str:
    """Build a SQL predicate that is true for finite numbers and false for null, NaN and infinity."""
    return f"coalesce(abs({value}) < CAST('inf' AS DOUBLE), false)"


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 where the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + F.exp(-log_odds))
