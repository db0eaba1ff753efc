"""Validation and parsing of numeric values."""

import math
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyseq.functions import ColumnOrName, as_column

# An ASCII decimal with optional sign, point and exponent. A plain cast would also accept "1d" and "Inf".
DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a value is finite. Null gives null, and NaN gives false as Spark orders it above infinity."""
    return F.abs(value) < math.inf


def is_measurement(value: ColumnOrName) -> Column:
    """Check whether a count or TPM is non-null, finite and non-negative. Never returns null."""
    value = as_column(value)
    return value.isNotNull() & (value >= 0) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    return F.when(is_finite(value), as_column(value))


def parse_number(field: ColumnOrName) -> Column:
    """Parse a text field as a finite decimal number, ignoring surrounding quotes and spaces. Return null if invalid."""
    field = as_column(field)
    decimal = F.regexp_extract(field, rf'^[" ]*+({DECIMAL})[" ]*+\z', 1).try_cast(
        "double"
    )
    # Fast path: nearly every value is a plain integer, and casting it directly halves the parsing time.
    integer = field.try_cast("bigint").cast("double")
    return F.when(field.rlike(r"^[0-9]{1,15}\z"), integer).otherwise(
        finite_or_null(decimal)
    )


def share(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part / total`` if the total is positive, otherwise 0."""
    total = as_column(total)
    return F.when(total > 0, as_column(part) / total).otherwise(0.0)


def at_least_one(value: ColumnOrName) -> Column:
    """Clamp a value to a minimum of 1 so it is safe to use as a divisor or in a logarithm."""
    return F.greatest(as_column(value), F.lit(1))


def snap_to_zero(value: Column, tolerance: float = 1e-6) -> Column:
    """Replace values within ``tolerance`` of zero with exactly 0 to remove floating-point noise."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``F.lit`` would shift the value by the system time zone."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")
