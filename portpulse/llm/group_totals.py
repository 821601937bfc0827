"""The total of a group beside each of its rows, however large the group is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portpulse.operators.groups import with_group


def with_total(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over the rows with an equal ``group``.

    Nulls form a group.  The sum is null beyond 64 bits.
    """
    totals = df.groupBy(group).agg(F.count("*").alias("_n"), F.try_sum(value).alias(name))
    return with_group(df, totals, [group], "_n")
