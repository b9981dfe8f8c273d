"""Global ranks and running sums without pulling rows into one partition.

A window with no ``partitionBy`` moves every row into a single task.  These
helpers keep the work spread: rows are range-partitioned by the order key,
numbered inside each partition, and shifted by per-partition offsets that
come from a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def _num_partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def dense_rank_by(df: DataFrame, order: Sequence[Column | str], out_col: str, start: int = 0,
                  num_partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in the total order ``order``.

    ``order`` must be unique per row.  One range shuffle; the offset table
    holds one row per partition and is broadcast.  Range bounds come from a
    sample, so the range-partitioned rows are written once (to the shared
    checkpoint folder) with their partition-local numbers: the partition
    sizes and the numbering then read the same rows, even when tasks are
    retried.
    """
    from ..session import materialize

    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n = _num_partitions(df, num_partitions)
    numbered = (materialize(df.repartitionByRange(n, *order_cols)
                            .sortWithinPartitions(*order_cols)
                            .withColumn("_rank_mid", F.monotonically_increasing_id()), "rank")
                .withColumn("_rank_part", F.shiftright(F.col("_rank_mid"), _LOCAL_BITS))
                .withColumn("_rank_local", F.col("_rank_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    sizes = numbered.groupBy("_rank_part").agg(F.count(F.lit(1)).alias("_rank_size"))
    offsets = sizes.select(
        "_rank_part",
        F.coalesce(F.sum("_rank_size").over(
            Window.orderBy("_rank_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_rank_offset"))
    return (numbered.join(F.broadcast(offsets), "_rank_part")
            .withColumn(out_col, (F.col("_rank_offset") + F.col("_rank_local") + F.lit(start)).cast("long"))
            .drop("_rank_mid", "_rank_part", "_rank_local", "_rank_offset"))


_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}


def blocked_running(df: DataFrame, keys: Sequence[str], index_col: str, value_col: str, out_col: str,
                    agg: str = "sum", block_size: int = 4096, inclusive: bool = False,
                    tie: str | None = None, default=None) -> DataFrame:
    """Running ``agg`` (sum, max or min) of ``value_col`` in ``(index_col, tie)`` order within each ``keys`` group.

    Rows are windowed per ``(keys, index div block_size)``, so one huge group
    is spread over many tasks; block results are combined in a second, much
    smaller window per group (one row per block) and joined back.  The order
    ``(index_col, tie)`` must be unique within a group; ``index_col`` need not
    be dense.  Rows before the first of a group get ``default``.
    """
    keys = list(keys)
    fn = _AGGS[agg]
    order = [index_col] + ([tie] if tie else [])
    blocked = df.withColumn("_ps_block", F.floor(F.col(index_col) / F.lit(block_size)).cast("long"))
    frame = (Window.partitionBy(*keys, "_ps_block").orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    local = blocked.withColumn("_ps_local", fn(value_col).over(frame))
    totals = blocked.groupBy(*keys, "_ps_block").agg(fn(value_col).alias("_ps_total"))
    block_frame = (Window.partitionBy(*keys).orderBy("_ps_block")
                   .rowsBetween(Window.unboundedPreceding, -1))
    carry = totals.select(*keys, "_ps_block", fn("_ps_total").over(block_frame).alias("_ps_carry"))
    parts = [F.col("_ps_carry"), F.col("_ps_local")]
    if agg == "sum":
        combined = F.coalesce(F.col("_ps_carry"), F.lit(0)) + F.coalesce(F.col("_ps_local"), F.lit(0))
    elif agg == "max":
        combined = F.greatest(*parts)
    else:
        combined = F.least(*parts)
    if default is not None:
        combined = F.coalesce(combined, F.lit(default))
    return (local.join(carry, [*keys, "_ps_block"])
            .withColumn(out_col, combined)
            .drop("_ps_block", "_ps_local", "_ps_carry"))


def blocked_prefix_sum(df: DataFrame, keys: Sequence[str], index_col: str, value_col: str, out_col: str,
                       block_size: int = 4096, inclusive: bool = False) -> DataFrame:
    """Running sum of ``value_col`` in ``index_col`` order within each ``keys`` group (see ``blocked_running``)."""
    out = blocked_running(df, keys, index_col, value_col, out_col, "sum", block_size, inclusive)
    return out.withColumn(out_col, F.col(out_col).cast("long"))
