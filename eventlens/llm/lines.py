"""Removal of boilerplate lines that many sites share, with DataFrame functions only.

Each line is known by 128 bits of hash.  HyperLogLog sketches per line count the distinct
sites and the distinct texts that carry it; sketches are merged by aggregation, so a line that stands on
every page never meets in one task.  Lines with an estimate too near the threshold to tell
get exact distinct counts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.tables import stored, text_key, unused

MIN_SITES = 10
#: Log2 of a sketch's registers, and its relative standard error.
SKETCH_BITS = 10
SKETCH_ERROR = 1.04 / math.sqrt(1 << SKETCH_BITS)

#: ASCII white space; a line of nothing else is blank.
BLANKS = " \t\n\x0b\x0c\r"


def line_sites(docs: DataFrame, text_col: str, site_col: str) -> DataFrame:
    """One row per distinct text, site that has it, and non-blank line in it: ``line``, ``text`` (hashes) and ``site``."""
    lines = docs.select(text_key(F.col(text_col)).alias("text"), F.col(site_col).alias("site"),
                        F.explode(F.array_distinct(F.split(text_col, "\n", -1))).alias("line"))
    return (lines.where(F.btrim("line", F.lit(BLANKS)) != "")
            .select(text_key(F.col("line")).alias("line"), "text", "site").distinct())


def boilerplate(sites: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The ``line`` hashes that at least ``min_sites`` distinct sites carry, in as many distinct texts.

    A text that was copied whole, to however many sites, is one text: copies of a page are a
    matter for document deduplication, and don't make its lines boilerplate.
    """
    doubt = max(1.0, 4 * SKETCH_ERROR * min_sites)
    counts = [F.hll_sketch_estimate(F.hll_sketch_agg(c, F.lit(SKETCH_BITS))) for c in ("site", "text.a")]
    spread = (sites.groupBy("line").agg(F.least(*counts).alias("estimate"))
              .where(F.col("estimate") >= min_sites - doubt))
    spread = stored(spread, "line-spread")
    near = spread.where(F.col("estimate") <= min_sites + doubt).select("line")
    exact = (sites.join(near, "line", "left_semi").groupBy("line")
             .agg(F.least(F.count_distinct("site"), F.count_distinct("text")).alias("n"))
             .where(F.col("n") >= min_sites))
    return spread.where(F.col("estimate") > min_sites + doubt).select("line").union(exact.select("line"))


def without_boilerplate(docs: DataFrame, text_col: str = "text", site_col: str = "source",
                        min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text_col``, ``lines_removed`` (long) and ``only_boilerplate``.

    Every row and column stays (input columns of these two names are replaced).  Blank lines are
    never boilerplate; a null site counts as no site; null texts stay null.  A text that
    consists of boilerplate alone is left whole, as it is a copy rather than a page with a frame;
    ``only_boilerplate`` marks it, for callers that want such pages gone.
    """
    docs = docs.drop("lines_removed", "only_boilerplate")
    sites = stored(line_sites(docs, text_col, site_col), "line-sites")
    cut, same, rest = (unused(docs, n) for n in ("cut", "same", "rest"))
    marks = (sites.join(boilerplate(sites, min_sites), "line", "left_semi")
             .groupBy(F.col("text").alias(same)).agg(F.collect_set("line").alias(cut)))  # lines of one text
    lines = F.split(text_col, "\n", -1)
    kept = F.filter(lines, lambda x: ~F.array_contains(cut, text_key(x)))
    has_text = F.btrim(F.array_join(rest, "\n"), F.lit(BLANKS)) != ""
    joined = (docs.withColumn(same, text_key(F.col(text_col))).join(marks, same, "left")
              .withColumn(rest, F.when(F.col(cut).isNotNull(), kept)))
    changed = F.coalesce(has_text, F.lit(False))
    return (joined.withColumn("lines_removed", F.when(changed, F.size(lines) - F.size(rest)).otherwise(0).cast("long"))
            .withColumn(text_col, F.when(changed, F.array_join(rest, "\n")).otherwise(F.col(text_col)))
            .withColumn("only_boilerplate", F.coalesce(~has_text, F.lit(False)))
            .select(*docs.columns, "lines_removed", "only_boilerplate"))
