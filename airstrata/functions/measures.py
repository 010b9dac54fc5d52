"""Validation and formatting expressions for sensor measurements."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_number, when

# Physically possible range of each measure, with inclusive bounds.
PHYSICAL_RANGE = {
    "CO2_level": (0, math.inf),
    "humidity": (0, 100),
    "temperature": (-273, math.inf),
}

# Range of a working indoor sensor. Error codes (-1, 255, -999, 9999) fall outside it.
OPERATING_RANGE = {
    "CO2_level": (300, 9000),
    "humidity": (0, 100),
    "temperature": (-60, 80),
}

REPORT_DECIMALS = 3


def is_finite(measure: str) -> Column:
    """Return whether the value is finite, or null if it is null.

    NaN returns false because Spark orders it above infinity.
    """
    return F.abs(measure) < math.inf


def finite_or_null(measure: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(measure), col(measure))


def is_possible(measure: str) -> Column:
    """Return whether the value is finite and physically possible."""
    return is_finite(measure) & col(measure).between(*PHYSICAL_RANGE[measure])


def is_plausible(measure: str) -> Column:
    """Return whether the value is within the sensor's operating range."""
    return col(measure).between(*OPERATING_RANGE[measure])


def plausible_or_null(measure: str) -> Column:
    """Replace error codes and other values outside the operating range with null."""
    return when(is_plausible(measure), col(measure))


def format_report_number(value: Column) -> Column:
    """Format a number with thousands separators and three decimals, rounding half to even."""
    return format_number(value, REPORT_DECIMALS)
