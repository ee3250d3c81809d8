"""Gapless row numbers without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayclose.session import freeze


def number_rows(df: DataFrame, order: tuple[str, ...], groups: tuple[str, ...] = (), into: str = "slot") -> DataFrame:
    """Number the rows of each group from 0 in the order of ``order``, nulls first; without groups, all rows.

    Rows are split into ranges and stored in order, each with its place in its partition. A partition's
    rows of a group then only need the number of the group's rows in earlier partitions, which is a
    table of at most one row for each partition and group.
    """
    row, part, first, before = "_row", "_part", "_first", "_before"
    ordered = df.repartitionByRange(*groups, *order).sortWithinPartitions(*groups, *order)
    stored = freeze(ordered.withColumn(row, F.monotonically_increasing_id()), "numbered").withColumn(part, F.shiftright(row, 33))
    keys = [f"_group{i}" for i in range(len(groups))]
    earlier = Window.partitionBy(*keys).orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)
    parts = (stored.groupBy(F.col(part).alias("_in"), *[F.col(g).alias(k) for g, k in zip(groups, keys)])
             .agg(F.min(row).alias(first), F.count("*").alias("_n"))
             .withColumn(before, F.coalesce(F.sum("_n").over(earlier), F.lit(0))))
    same = F.col(part) == F.col("_in")
    for g, k in zip(groups, keys):
        same = same & F.col(g).eqNullSafe(F.col(k))
    return stored.join(parts, same).select(*df.columns, (F.col(row) - F.col(first) + F.col(before)).alias(into))
