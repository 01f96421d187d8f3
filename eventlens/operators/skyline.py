"""Skyline: the points that no other point dominates or equals in both coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.scan import DEFAULT_ROWS_PER_CHUNK, Scan, keyed_scan


def skyline(points: DataFrame, x: str = "x", y: str = "y",
            rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Rows with no *other* row having ``x' >= x`` and ``y' >= y``.

    Points are first reduced to distinct coordinates with their multiplicity.
    Walking the coordinates by ``x`` descending, then ``y`` descending, a
    coordinate is undominated exactly when its ``y`` exceeds every ``y``
    seen before it - a prefix maximum, run as a distributed scan.  A
    coordinate held by several rows is dropped last (its copies remove each
    other), but it still dominates the points below it.  Rows with a NULL
    coordinate take no part.
    """
    pts = points.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    coords = pts.groupBy(x, y).agg(F.count(F.lit(1)).alias("_copies"))
    # x descending then y descending, as one integral sort key (|y| < 2^31)
    coords = coords.withColumn("_order", -(F.col(x).cast("long") * F.lit(1 << 32)
                                           + F.col(y).cast("long")))
    scanned = keyed_scan(coords, [], "_order", [Scan("_ymax", "max", F.col(y), inclusive=False)],
                         rows_per_chunk=rows_per_chunk)
    kept = scanned.filter((F.col("_ymax").isNull() | (F.col(y) > F.col("_ymax")))
                          & (F.col("_copies") == 1)).select(x, y)
    return pts.join(kept, [x, y], "left_semi")
