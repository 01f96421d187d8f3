"""Global numbering of rows in a sort order, without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Low bits of ``monotonically_increasing_id`` that count the rows of one partition.
POSITION_BITS = 33


def number_rows(df: DataFrame, order_cols: list[str], out: str = "id") -> DataFrame:
    """``out`` = 1..n over ``df`` sorted by ``order_cols`` (strings compare by code point, nulls come first).

    A window ordered over the whole table would sort everything in one task.  Spark
    instead samples the sort keys, cuts them into ranges of about equal size, and sorts the ranges in
    parallel, whatever prefix the keys share.  The sorted rows are checkpointed, so that their ranges stay
    as they are; each range is then shifted by the number of rows in those before it, a table with
    one row per range.  Only rows equal in all of ``order_cols`` stay together; their order among each other is free.
    """
    spot, part = "_spot", F.shiftright("_spot", POSITION_BITS).alias("_part")
    rows = (df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
            .withColumn(spot, F.monotonically_increasing_id()).checkpoint())
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (rows.groupBy(part).agg(F.count(F.lit(1)).alias("_size"))
              .select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_shift")))
    position = F.col(spot).bitwiseAND(F.lit((1 << POSITION_BITS) - 1))
    return (rows.select("*", part).join(F.broadcast(shifts), "_part")
            .withColumn(out, (F.col("_shift") + position + 1).cast("int")).drop("_part", spot, "_shift"))
