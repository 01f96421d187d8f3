"""Last writer wins, and the upsert merge of a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: str, cols: list[str]) -> DataFrame:
    """Per key, the values of ``cols`` from the row with the greatest ``order``.

    ``max_by`` over a struct is a plain aggregate: it combines partially
    before the shuffle, so a hot key costs one row per task, not all its rows.
    """
    picked = F.max_by(F.struct(*[F.col(c) for c in cols + [order]]), F.col(order)).alias("_latest")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_latest.{c}").alias(c)
                                                         for c in cols + [order]])


def merge_upsert(target: DataFrame, updates: DataFrame, keys: list[str],
                 set_cols: list[str], replace: bool = False) -> DataFrame:
    """The table after an upsert of ``updates`` (one row per key) into ``target``.

    Matched rows take ``set_cols`` from the update; with ``replace`` their
    other columns become NULL (whole-document replace), otherwise they keep
    their old values (partial update).  Unmatched updates are inserted with
    NULL in the other columns.  Target rows without an update are unchanged.
    Rows are matched with a full outer join on the keys; nothing is deleted.
    """
    cols = target.columns
    t = target.withColumn("_in_t", F.lit(True))
    u = updates.select(*keys, *[F.col(c).alias(f"_u_{c}") for c in set_cols]).withColumn(
        "_in_u", F.lit(True))
    joined = t.join(u, keys, "full_outer")
    out = []
    for c in cols:
        if c in keys:
            out.append(F.col(c))
        elif c in set_cols:
            out.append(F.when(F.col("_in_u"), F.col(f"_u_{c}")).otherwise(F.col(c))
                       .cast(target.schema[c].dataType).alias(c))
        elif replace:
            out.append(F.when(F.col("_in_u"), F.lit(None)).otherwise(F.col(c))
                       .cast(target.schema[c].dataType).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def newest_updates(target_order: DataFrame, updates: DataFrame, keys: list[str],
                   order: str) -> DataFrame:
    """The updates (one per key, the greatest ``order``) that are newer than what is applied.

    ``target_order`` holds ``keys + [order]`` for what the table currently
    reflects.  Replayed or out-of-date updates drop out here, so applying the
    result never moves a key back to an older version.
    """
    latest = latest_per_key(updates, keys, order,
                            [c for c in updates.columns if c not in keys and c != order])
    current = target_order.select(*keys, F.col(order).alias("_applied"))
    return (latest.join(current, keys, "left")
            .filter(F.col("_applied").isNull() | (F.col(order) > F.col("_applied")))
            .drop("_applied"))
