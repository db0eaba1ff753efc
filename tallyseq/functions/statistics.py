"""Aggregates with exact results for degenerate groups, and distribution functions for p-values.

Special functions come from Apache Commons Math, which ships with Spark.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyseq.functions import ColumnOrName, as_column

# P-values are clamped to this minimum so that their logarithm, as used in volcano plots, is finite.
MIN_P_VALUE = 1e-300


def varies(value: ColumnOrName, tolerance: float = 0.0) -> Column:
    """Aggregate: check whether the values in a group differ by more than ``tolerance``."""
    return F.max(value) - F.min(value) > tolerance


def sample_std(value: ColumnOrName) -> Column:
    """Aggregate: return the sample standard deviation; null for a single value and exactly 0 for a constant group."""
    return F.when(varies(value), F.stddev_samp(value)).when(F.count(value) > 1, 0.0)


def pearson(x: ColumnOrName, y: ColumnOrName, tolerance: float = 0.0) -> Column:
    """Aggregate: return Pearson's r over complete pairs; null for fewer than three pairs or a constant column."""
    is_defined = (F.count(x) >= 3) & varies(x, tolerance) & varies(y, tolerance)
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(is_defined, clamp(correlation, -1.0, 1.0))


def clamp(value: Column, low: float | Column, high: float | Column) -> Column:
    """Clamp a value to ``[low, high]``. Null bounds are ignored."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def clamp_p_value(p_value: Column) -> Column:
    return clamp(p_value, MIN_P_VALUE, 1.0)


def student_p_value(t: ColumnOrName, degrees_of_freedom: ColumnOrName) -> Column:
    """Return the two-sided p-value from Student's t distribution. Degrees of freedom may be fractional."""
    t = as_column(t)
    dof = as_column(degrees_of_freedom)
    p_value = _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t * t), dof / 2, F.lit(0.5)
    )
    return clamp_p_value(p_value)


def log_factorial(n: Column) -> Column:
    """Return the natural logarithm of ``n!``."""
    return _call_special_function("Gamma", "logGamma", n + 1)


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    java_class = F.lit(f"org.apache.commons.math3.special.{class_name}")
    double_args = (arg.cast("double") for arg in args)
    return F.java_method(java_class, F.lit(method), *double_args).cast("double")
