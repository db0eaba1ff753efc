"""Exact medians of groups of any size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyseq.functions.statistics import clamp
from tallyseq.scaling.lookup import attach
from tallyseq.scaling.ordering import get_max_group_size
from tallyseq.settings import get_max_group_rows


def compute_grouped_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *extra_aggs: Column,
    largest: int | None = None
) -> DataFrame:
    """Return one row per group with the exact ``median`` of a non-null column and any ``extra_aggs``.

    Spark's median holds every distinct value of a group in one task. For large groups, approximate quantiles
    first bound the median, and values are clamped to those bounds. This preserves the median while reducing
    a group of n values to O(sqrt(n)) distinct values.

    ``df`` is scanned more than once. Pass the maximum group size as ``largest`` if it is already known.
    """
    if largest is None:
        largest = get_max_group_size(df, keys)
    median_input = F.col(value_col)
    if largest > get_max_group_rows(df.sparkSession):
        df = attach(
            df, _estimate_median_bounds(df, keys, value_col, largest), keys, "left"
        )
        median_input = clamp(median_input, F.col("_low"), F.col("_high"))
    return df.groupBy(*keys).agg(F.median(median_input).alias("median"), *extra_aggs)


def compute_global_median(df: DataFrame, value: Column) -> float | None:
    """Return the exact median of an expression's non-null values, or None if there are none."""
    values_df = df.select(F.lit(0).alias("everything"), value.alias("value")).dropna()
    median_row = compute_grouped_median(values_df, ["everything"], "value").first()
    return median_row["median"] if median_row else None


def _estimate_median_bounds(
    df: DataFrame, keys: Sequence[str], value_col: str, largest: int
) -> DataFrame:
    # The rank error of percentile_approx is at most size / accuracy. Placing the bounds three times that far from
    # the median leaves a margin of more than one rank in every group with more than `accuracy` rows.
    accuracy = max(8, 2 * math.isqrt(largest))
    bounds = F.percentile_approx(
        value_col, [0.5 - 3 / accuracy, 0.5 + 3 / accuracy], accuracy
    )
    bounds_df = df.groupBy(*keys).agg(
        F.count("*").alias("_size"), bounds.alias("_ends")
    )
    return bounds_df.filter(F.col("_size") > accuracy).select(
        *keys, F.col("_ends")[0].alias("_low"), F.col("_ends")[1].alias("_high")
    )
