"""Shared measure and label definitions that keep reports consistent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(28,2)"

# Inclusive upper bound of each age band; older customers are "65+".
AGE_BANDS = {"<18": 17, "18-24": 24, "25-34": 34, "35-44": 44, "45-54": 54, "55-64": 64}


def to_money(amount: Column | str) -> Column:
    """Cast an amount to `MONEY_TOTAL_TYPE`, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL_TYPE)


def money_sum(amount: Column | str) -> Column:
    """Sum amounts exactly, returning 0 for empty or all-null input."""
    return to_money(F.sum(amount))


def count_sum(count: Column | str) -> Column:
    """Sum partial counts, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(count), F.lit(0))


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide as doubles to avoid decimal rounding, returning null if `divisor` is 0."""
    dividend, divisor = (
        F.col(col) if isinstance(col, str) else col for col in (dividend, divisor)
    )
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def truncate_to_month(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def to_month_index(date: Column | str) -> Column:
    """Return the number of months since year 0, for computing calendar month differences."""
    return F.year(date) * 12 + F.month(date) - 1


def age_group(col_name: str = "age") -> Column:
    """Bucket ages into the dashboard's age bands, using 'Unknown' for null."""
    age = F.col(col_name)
    band = F.when(age.isNull(), "Unknown")
    for label, max_age in AGE_BANDS.items():
        band = band.when(age <= max_age, label)
    return band.otherwise("65+")


def is_cancelled() -> Column:
    """Check whether an order is cancelled by either flag or status, as the two can disagree."""
    return F.col("cancellation_flag") | F.col("order_status").eqNullSafe("Cancelled")
