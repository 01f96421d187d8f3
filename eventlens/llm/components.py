"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.tables import stored


def _to_smallest(links: DataFrame, keep_smaller: bool) -> DataFrame:
    """Hang the neighbours of each ``x`` on the smallest among them and ``x`` itself."""
    least = links.groupBy("x").agg(F.min("y").alias("m")).withColumn("m", F.least("x", "m"))
    joined = links.join(least, "x")
    far = joined.where(F.col("y") > F.col("x")) if not keep_smaller else joined
    stars = far.select(F.col("y").alias("x"), F.col("m").alias("y"))
    if keep_smaller:
        stars = stars.union(least.select("x", F.col("m").alias("y")))
    return stars.where(F.col("x") > F.col("y")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (smallest node that links lead to) for every linked node but the roots.

    ``links`` has two long columns, ``x`` and ``y``.  Each round lets every node
    point its larger neighbours, then its smaller ones, at the smallest it knows;
    the number of rounds grows with the logarithm of the component size.  A node with very
    many links is only ever aggregated (map side first) and joined, never gathered.
    """
    links = stored(links.select(F.greatest("x", "y").alias("x"), F.least("x", "y").alias("y"))
                   .where("x > y").distinct(), "links")
    state = None
    while True:
        both = links.union(links.select(F.col("y").alias("x"), F.col("x").alias("y")))
        links = stored(_to_smallest(_to_smallest(both, False), True), "links")
        # a sum of hashes tells whether the set of links still changes
        found = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("x", "y").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return links.select(F.col("x").alias("node"), F.col("y").alias("component"))
        state = found
