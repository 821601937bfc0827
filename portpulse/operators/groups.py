"""Values of a group beside each of its rows, however large the group is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group that holds more than one row in so many is common; there are no more such groups than this.
COMMON = 1000


def with_group(df: DataFrame, groups: DataFrame, keys: list[str], count: str) -> DataFrame:
    """Inner join of ``df`` with ``groups``, which has one row for each value of ``keys``.

    ``count`` names the column of ``groups`` with the number of rows in ``df``; it
    is dropped.  Nulls are equal.  Rows of common groups stay where they are, since
    those groups are few and go to every task; only the others are shuffled.
    Both tables are read several times.
    """
    rows = groups.agg(F.sum(count)).first()[0] or 0
    keyed = df.withColumn("_group", F.struct(*keys))
    values = groups.withColumn("_group", F.struct(*keys)).drop(*keys)
    common = F.broadcast(values.where(F.col(count) * COMMON > rows).drop(count))
    rare = values.where(F.col(count) * COMMON <= rows).drop(count)
    out = keyed.join(common, "_group").unionByName(
        keyed.join(common.select("_group"), "_group", "left_anti").join(rare, "_group"))
    return out.drop("_group")
