"""Helpers shared by the corpus operators: stored tables, global row numbers, split buckets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import new_work_dir

#: Rows of one bucket that are compared in one go; larger buckets are split into cells.
CELL_ROWS = 2048


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (Spark ignores case in names)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    This cuts the lineage: a lost executor costs only the tasks it was running,
    and every later use reads the same rows.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model may learn labels from (by id checksum)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def text_key(text: Column) -> Column:
    """128 bits that stand for a text: equal texts, and in practice only they, share them."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def numbered(df: DataFrame, keys: list[str], out: str) -> DataFrame:
    """``df`` with ``out`` = 0 .. n-1 in the order of ``keys`` (nulls first), stored.

    Rows are range-partitioned and sorted in parallel; a table with one row per
    partition then shifts each partition's own count.  Rows equal in all keys are
    spread by their input position, so that many ties don't meet in one task.
    """
    tie, spot, part, shift = (unused(df, n) for n in ("tie", "spot", "part", "shift"))
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col(tie)]
    ranged = (df.withColumn(tie, F.monotonically_increasing_id())
              .repartitionByRange(*order).sortWithinPartitions(*order).drop(tie)
              .withColumn(spot, F.monotonically_increasing_id()))
    rows = stored(ranged, "numbered").withColumn(part, F.shiftright(spot, 33))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    shifts = (rows.groupBy(part).agg(F.count(F.lit(1)).alias(shift))
              .select(part, F.coalesce(F.sum(shift).over(before), F.lit(0)).alias(shift)))
    local = F.col(spot).bitwiseAND(F.lit((1 << 33) - 1))
    return (rows.join(F.broadcast(shifts), part)  # one row per partition of the sort
            .withColumn(out, F.col(shift) + local).drop(part, spot, shift))


def meeting_cells(rows: DataFrame, key: str, member: str, limit: int = CELL_ROWS) -> DataFrame:
    """Rows whose ``key`` occurs again, dealt into cells in which every two rows of a key meet.

    A key with more than ``limit`` rows is cut into k chunks by a hash of
    ``member``; chunk i goes to the cells {i, 0} .. {i, k-1}, so no cell holds
    more than about two chunks however large the key is.  Adds ``cell`` (a long that
    names key and cell) and ``side`` (0 in a chunk's own cell, else 1 or 2):
    the pairs of a cell are those of side 0, and those of side 1 with side 2.
    """
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    chunks = F.ceil(F.col("members") / limit)
    return (rows.join(sizes, key)
            .withColumn("chunk", F.pmod(F.xxhash64(member, F.lit(7)), chunks))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)))
            .withColumn("cell", F.xxhash64(key, F.least("chunk", "other"), F.greatest("chunk", "other")))
            .withColumn("side", F.when(F.col("chunk") == F.col("other"), 0)
                        .when(F.col("chunk") < F.col("other"), 1).otherwise(2).cast("byte"))
            .drop("members", "chunk", "other"))


def by_cell(rows: DataFrame, *then: str) -> DataFrame:
    """Rows of a cell together in one partition, one after the other."""
    return rows.repartition("cell").sortWithinPartitions("cell", *then)


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, least: int = 20_000) -> Iterator[pa.Table]:
    """Tables of at least ``least`` rows (but for the last) that never cut a run of equal ``key``."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < least:
            continue
        table = pa.Table.from_batches(held)
        keys = table[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))  # the last run may go on in the next batch
        if cut:
            yield table.slice(0, cut)
            held, count = table.slice(cut).combine_chunks().to_batches(), len(keys) - cut
    if held:
        yield pa.Table.from_batches(held)


def smallest_labels(n: int, a: np.ndarray, b: np.ndarray, labels: np.ndarray | None = None) -> np.ndarray:
    """For nodes 0 .. n-1 and links a-b: the smallest node of each node's component."""
    labels = np.arange(n) if labels is None else labels
    while len(a):
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            break
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels != (up := labels[labels])).any():
            labels = up
    return labels
