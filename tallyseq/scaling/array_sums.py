"""Tree reduction that sums per-task numeric arrays without collecting them all on one node."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_FAN_IN = 16
_MAX_COLLECTED_CELLS = 32_000_000


def tree_reduce_parts(
    partial_sums: DataFrame, keys: Sequence[str], n_parts: int, n_cells: int
) -> DataFrame:
    """Tree-reduce arrays until each key has few enough for ``sum_packed_arrays`` to sum on one node.

    ``partial_sums`` has the key columns, a ``part`` index below ``n_parts``, and a binary ``packed`` column holding
    an array of ``n_cells`` float64 values.
    """

    def sum_group(group: pd.DataFrame) -> pd.DataFrame:
        return group.head(1).assign(
            packed=[sum_packed_arrays(group["packed"]).tobytes()]
        )

    fan_in = max(2, min(MAX_FAN_IN, _MAX_COLLECTED_CELLS // n_cells))
    while n_parts > fan_in:
        n_parts = math.ceil(n_parts / fan_in)
        regrouped = partial_sums.withColumn("part", F.col("part") % n_parts)
        partial_sums = regrouped.groupBy(*keys, "part").applyInPandas(
            sum_group, regrouped.schema
        )
    return partial_sums


def sum_packed_arrays(packed_arrays: Sequence[bytes]) -> np.ndarray:
    return sum(np.frombuffer(buffer, np.float64) for buffer in packed_arrays)
