"""Small aggregation helpers shared by the page analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.times import RANGES


def share_of_total(count_col: str, partition: Sequence[str] = ()) -> Column:
    """A count divided by the sum of that count over ``partition``.

    Used on grouped outputs only, where the rows are the groups (severity
    names, hosts), so the window sees a handful of rows per partition.
    """
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*partition))


def widest_range(labels: Sequence[str]) -> str:
    """The label of the longest of the given trailing ranges."""
    return max(labels, key=lambda label: RANGES[label])


def pivot_values(df: DataFrame, column: str) -> list[str]:
    """Distinct non-null values of a column that become pivot columns, sorted.

    Only these values reach the driver: they are the columns of the result.
    """
    values = df.where(F.col(column).isNotNull()).select(column).distinct()
    return sorted(r[0] for r in values.collect())


def column_names(values: Sequence[str], taken: Sequence[str] = ()) -> list[str]:
    """A column name for each value, unique whatever the letter case.

    A value that equals an earlier name but for its case gets the next free
    number, as in ``alert`` and ``alert_2``, so the table can be written.
    """
    used, names = {name.lower() for name in taken}, []
    for value in values:
        name, number = value, 1
        while name.lower() in used:
            number += 1
            name = f"{value}_{number}"
        used.add(name.lower())
        names.append(name)
    return names
