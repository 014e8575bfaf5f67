"""Running totals over all rows of a table in order, without one task that reads them all.

The rows are written in ranges of the order, one range a task.  Each range is summed
by itself, and a small table of the ranges' own totals says what came before it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.storage import new_work_path


def running_totals(df: DataFrame, order: Sequence[Column], totals: Mapping[str, Column], *,
                   group: Sequence[str] = ()) -> DataFrame:
    """``df`` with a column for each of ``totals``: its sum up to and including the row.

    ``order`` must tell all rows of a group apart.  Sums restart for every value of
    the ``group`` columns, which must not be NULL; one group may hold most rows.
    NULL values add nothing, and a sum of no values is 0.
    """
    values = {name: f"_{name}" for name in totals}
    keys = ["_range", *group]
    path = new_work_path(df.sparkSession, "ranges")
    (
        df.withColumns({values[name]: value for name, value in totals.items()})
        .repartitionByRange(*group, *order)
        .withColumn("_range", F.spark_partition_id())
        .write.parquet(path)
    )
    rows = df.sparkSession.read.parquet(path)
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy(*keys).agg(*(F.sum(v).alias(v) for v in values.values()))
    ranges = ranges.select(*keys, *(F.sum(v).over(before).alias(f"{v}_before") for v in values.values()))
    so_far = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = rows.withColumns({name: F.sum(v).over(so_far) for name, v in values.items()})
    nothing = F.lit(0)
    return summed.join(ranges.hint("merge"), keys).select(
        *df.columns,
        *((F.coalesce(name, nothing) + F.coalesce(f"{v}_before", nothing)).alias(name) for name, v in values.items()),
    )


def previous_rows(df: DataFrame, order: Sequence[str], *, group: Sequence[str]) -> DataFrame:
    """``df`` with a column ``previous``: the row just before in its group (NULL for the first).

    The ``order`` columns must tell all rows of a group apart; neither they nor ``group``
    may be NULL.  One group may hold most rows: each range of the order is worked on by
    itself, after the last row that its groups have in earlier ranges.
    """
    path = new_work_path(df.sparkSession, "ranges")
    df.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path).withColumn("_carried", F.lit(False))
    row = F.struct(*order, *(c for c in df.columns if c not in order))
    last = rows.groupBy("_range", *group).agg(F.max_by(row, F.struct(*order)).alias("_last"))
    earlier = F.lag("_last").over(Window.partitionBy(*group).orderBy("_range"))
    carried = last.select("_range", earlier.alias("_last")).filter("_last is not null")
    carried = carried.select("_last.*", "_range", F.lit(True).alias("_carried"))
    in_order = Window.partitionBy("_range", *group).orderBy(*order)
    found = rows.unionByName(carried).withColumn("previous", F.lag(row).over(in_order))
    return found.filter(~F.col("_carried")).drop("_range", "_carried")
