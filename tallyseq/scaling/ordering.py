"""Row numbers and running aggregates over groups that may be too large for a single window partition.

A window sorts each group in one task. For oversized groups or a global ordering, the rows are instead
range-partitioned into slices. The window is evaluated per slice, and the result is combined with an offset:
the aggregate of the same group over all preceding slices.
"""

import itertools
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyseq.functions import ColumnOrName
from tallyseq.scaling.lookup import attach
from tallyseq.settings import get_max_group_rows
from tallyseq.sources.scratch import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)

# monotonically_increasing_id stores the per-partition row index in this many low bits, and the partition ID above them.
_ROW_NUMBER_BITS = 33


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` whose partial results can be re-aggregated or combined pairwise."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Define a sum over preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def running_min(value: ColumnOrName) -> RunningAggregate:
    """Define a minimum over preceding rows, which is null for the first row."""
    return RunningAggregate(value, F.min, F.least)


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Define a maximum over preceding rows, which is null for the first row."""
    return RunningAggregate(value, F.max, F.greatest)


def get_max_group_size(rows: DataFrame, keys: Sequence[str]) -> int:
    return rows.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add consecutive one-based row numbers within each group, or globally if ``keys`` is empty."""
    if not keys:
        return checkpoint_with_index(rows.orderBy(*order), output_col)[0]
    indexed_df = with_running_aggregates(
        rows, keys, order, **{output_col: running_sum(F.lit(1))}
    )
    return indexed_df.withColumn(output_col, F.col(output_col) + 1)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add ``aggregates`` over the preceding rows of each group, excluding the current row.

    The keys must not be null, and ``order`` must be unique within each group.
    """
    if keys:
        rows, n_rows = checkpoint_with_count(rows)
        max_group_rows = get_max_group_rows(rows.sparkSession)
        if n_rows <= max_group_rows or get_max_group_size(rows, keys) <= max_group_rows:
            return _apply_running_aggregates(
                rows, _preceding_rows_window(keys, order), aggregates, carried=False
            )

    # Range boundaries are resampled on every execution, so checkpoint to keep slice assignments stable.
    sliced_df = rows.repartitionByRange(*keys, *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    sliced_df, metrics = checkpoint_with_metrics(sliced_df, last_slice=F.max("_slice"))
    slice_keys = ["_slice", *keys]
    n_slices = 1 + (metrics["last_slice"] or 0)
    if n_slices > 1:
        sliced_df = attach(
            sliced_df,
            _compute_slice_offsets(sliced_df, keys, aggregates),
            slice_keys,
            "left",
        ).repartitionById(n_slices, "_slice")
    return _apply_running_aggregates(
        sliced_df,
        _preceding_rows_window(slice_keys, order),
        aggregates,
        carried=n_slices > 1,
    ).drop("_slice")


def checkpoint_with_index(
    rows: DataFrame, index_col: str, first: int = 1
) -> tuple[DataFrame, int]:
    """Checkpoint the rows and index them in their current order. Return the DataFrame and its row count.

    The index is ``first`` plus the row's position in its partition plus the sizes of all preceding partitions.
    """
    with_id_df = checkpoint(rows.withColumn("_id", F.monotonically_increasing_id()))
    partition_id = F.shiftright("_id", _ROW_NUMBER_BITS).cast("int")
    partition_sizes = dict(with_id_df.groupBy(partition_id).count().collect())
    offsets = itertools.accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=first,
    )
    offset = F.lit(np.fromiter(offsets, np.int64))[partition_id]
    return with_id_df.withColumn(
        index_col, offset + F.col("_id") % 2**_ROW_NUMBER_BITS
    ).drop("_id"), sum(partition_sizes.values())


def _preceding_rows_window(
    keys: Sequence[str], order: Sequence[ColumnOrName]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _apply_running_aggregates(
    rows: DataFrame,
    window: WindowSpec,
    aggregates: dict[str, RunningAggregate],
    carried: bool,
) -> DataFrame:
    """Evaluate the aggregates over ``window``. If ``carried``, each output column already holds its slice offset."""
    return rows.withColumns(
        {
            name: combine(
                aggregate(value).over(window), F.col(name) if carried else F.lit(None)
            )
            for name, (value, aggregate, combine) in aggregates.items()
        }
    )


def _compute_slice_offsets(
    sliced_df: DataFrame, keys: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Aggregate over preceding slices. Return at most one row per slice, as only its first group can start earlier."""
    slice_aggs_df = sliced_df.groupBy("_slice", *keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    window = _preceding_rows_window(keys, ["_slice"])
    offsets_df = slice_aggs_df.select(
        "_slice",
        *keys,
        F.count("*").over(window).alias("_earlier_slices"),
        *(
            agg.aggregate(name).over(window).alias(name)
            for name, agg in aggregates.items()
        ),
    )
    return offsets_df.filter(F.col("_earlier_slices") > 0).drop("_earlier_slices")
