"""Count-buffered release: rows leave a task only in complete groups of ``n``.

Batch form: number each shard's rows in arrival order (a distributed prefix
count); a row belongs to group ``(number - 1) div n + 1`` and is released when
its group is complete.  The remainder stays buffered.  On a stream, the numbering
goes on from the count that each shard has reached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.joins import lookup_join
from eventlens.operators.scan import DEFAULT_ROWS_PER_CHUNK, Scan, keyed_scan


def release_full_groups(df: DataFrame, shard: str, order: str = "seq", n: int = 10,
                        rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Rows of complete groups, with ``group_no``; repeated copies (equal ``order``) count once."""
    numbered = numbered_rows(df, None, shard, order, rows_per_chunk)
    # rows per shard straight from the input (a distinct count aggregates in
    # parallel), so the numbering scan is not run a second time
    totals = df.groupBy(shard).agg(F.count_distinct(order).alias("_rows"))
    return complete_groups(numbered, totals, shard, n)


def numbered_rows(df: DataFrame, carried: DataFrame | None, shard: str, order: str = "seq",
                  rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Rows with ``_number``, their place in the shard; ``carried`` holds the number reached before them."""
    return keyed_scan(df, [shard], order, [Scan("_number", "count", F.lit(1))],
                      rows_per_chunk=rows_per_chunk, dedup_on=[order], carried=carried)


def complete_groups(numbered: DataFrame, totals: DataFrame, shard: str, n: int = 10) -> DataFrame:
    """The numbered rows whose group is full, given how many ``_rows`` each shard has."""
    grouped = numbered.withColumn("group_no", F.floor((F.col("_number") - 1) / n) + 1)
    joined = lookup_join(grouped, totals, [shard], "inner")
    return (joined.filter(F.col("group_no") <= F.floor(F.col("_rows") / n))
            .drop("_number", "_rows"))
