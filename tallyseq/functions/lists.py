"""Conversions between sparse entries, dense arrays and named columns."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_dense_array(entries: str, field: str, length: str) -> Column:
    """Build an array of size ``length`` with each entry's ``field`` at its 1-based ``position`` and null elsewhere.

    Entries must be sorted by position. Each is left-padded with nulls to fill the gap before it, in linear time overall.
    """
    typed_null = f"get({entries}, -1).{field}"
    last_pos = f"coalesce(get({entries}, size({entries}) - 1).position, 0)"
    gap = f"entry.position - coalesce(get({entries}, at - 1).position, 0) - 1"
    padded = f"transform({entries}, (entry, at) -> concat(array_repeat({typed_null}, int({gap})), array(entry.{field})))"
    return F.expr(
        f"concat(flatten({padded}), array_repeat({typed_null}, int({length} - {last_pos})))"
    )


def array_to_columns(
    array_col: str, names: Iterable[str], reserved_names: Sequence[str]
) -> list[Column]:
    """Expand an array into columns. Case-insensitive name collisions get the suffix ``_2``, ``_3``, ..."""
    columns = []
    used_names = {name.lower() for name in reserved_names}
    for index, base_name in enumerate(names):
        name, suffix = base_name, 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name.lower())
        columns.append(F.col(array_col)[index].alias(name))
    return columns
