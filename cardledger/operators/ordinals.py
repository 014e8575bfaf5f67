"""Gap-free ordinals in a total order, computed without a single-task window.

``number_in_order`` numbers the distinct keys ``(major, minor)`` of a DataFrame
1, 2, 3 ... in ``(major, minor)`` order, optionally restarting for every value
of ``group`` columns.  ``minor`` must be an integral column (a line number or a
broker offset).

How it scales: keys are cut into blocks ``(group, major, minor >> block_bits)``.
A block holds at most ``2**block_bits`` distinct keys, so the window that ranks
keys inside a block is bounded no matter how skewed a file or partition is.
Each block's key count is aggregated into a small table (one row per block),
whose running sum gives every block its starting offset (over all files it is
summed in ranges, see ``operators.running``); that table is
merge-joined back to the rows without moving them again.  Rows with
equal keys are copies of one record: one of them is kept.

The result does not depend on how the input is split, so a recomputation after
a lost executor yields the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.operators.running import running_totals

DEFAULT_BLOCK_BITS = 20


def number_in_order(
    df: DataFrame,
    major: str,
    minor: str,
    *,
    group: Sequence[str] = (),
    id_col: str = "txn_id",
    block_bits: int = DEFAULT_BLOCK_BITS,
) -> DataFrame:
    """One row per distinct ``(group, major, minor)`` with a 1-based ``id_col``."""
    group = list(group)
    block_keys = [*group, major, "_block"]
    keyed = df.withColumn("_block", F.shiftright(F.col(minor), block_bits))

    in_block = Window.partitionBy(*block_keys).orderBy(F.col(minor))
    ranked = (
        keyed.withColumn("_prev_minor", F.lag(minor).over(in_block))
        .withColumn("_rank", F.dense_rank().over(in_block))
        .filter(F.col("_prev_minor").isNull() | (F.col("_prev_minor") != F.col(minor)))
        .drop("_prev_minor")
    )

    # One row per block; the running sum of earlier blocks is its offset.
    block_sizes = ranked.groupBy(*block_keys).agg(F.max("_rank").alias("_size"))
    if group:
        earlier = Window.partitionBy(*group).orderBy(major, "_block").rowsBetween(
            Window.unboundedPreceding, -1
        )
        offset = F.coalesce(F.sum("_size").over(earlier), F.lit(0))
    else:
        block_sizes = running_totals(block_sizes, [F.col(major), F.col("_block")], {"_up_to": F.col("_size")})
        offset = F.col("_up_to") - F.col("_size")
    offsets = block_sizes.select(*block_keys, offset.alias("_offset"))

    # The ranked rows are already hash-partitioned and sorted by the block
    # keys, so a merge join moves only the small offsets table and keeps the
    # rows where they are, spread over the window's partitions.
    return (
        ranked.join(offsets.hint("merge"), on=block_keys, how="inner")
        .withColumn(id_col, (F.col("_offset") + F.col("_rank")).cast("bigint"))
        .drop("_block", "_rank", "_offset")
    )
