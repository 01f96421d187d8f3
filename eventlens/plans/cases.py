"""Case-report topic -> sliding per-city sums -> risk level -> city risk documents.

Windows run on the broker's record time: ten seconds long, sliding by five.
The clock at a report's arrival is the greatest record time of the valid
reports before it; a report stays out of every window that ended three
seconds or more before that clock.  Each city window's sum maps to a risk
level, and the city's document takes the level and payload timestamp of its
latest window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.levels import risk_level
from eventlens.functions.messages import decode_cases
from eventlens.operators.lateness import arrival_clock, is_late, sliding
from eventlens.operators.latest import latest_per_key, merge_upsert
from eventlens.operators.scan import DEFAULT_ROWS_PER_CHUNK
from eventlens.plans.outputs import with_side_output, written
from eventlens.sources.tables import read_table
from eventlens.sources.topics import RECORD_ID, distinct_records

WINDOW_MS = 10_000
SLIDE_MS = 5_000
CLOCK_LAG_MS = 3_000


def case_memberships(records: DataFrame, size_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS,
                     lag_ms: int = CLOCK_LAG_MS,
                     rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """One row per (valid report, sliding window holding its record time), with ``clock`` and ``late``."""
    decoded = decode_cases(records).withColumn("valid", F.col("reject").isNull())
    clocked = arrival_clock(decoded, F.when(F.col("valid"), F.col("record_time")), "recv_seq",
                            out="clock", dedup_on=RECORD_ID, rows_per_chunk=rows_per_chunk)
    members = sliding(clocked.filter(F.col("valid")), "record_time", size_ms, slide_ms)
    return members.withColumn("late", is_late(F.col("window_end"), F.col("clock"), lag_ms))


def city_windows(members: DataFrame) -> DataFrame:
    """Per city and window with on-time reports: sum, level and the last arrival's payload time."""
    ontime = members.filter(~F.col("late"))
    return (ontime.groupBy("city_code", "window_start", "window_end")
            .agg(F.sum("count").alias("total"),
                 F.max_by("timestamp", "recv_seq").alias("timestamp"))
            .withColumn("level", risk_level(F.col("total")))
            .select("city_code", "window_start", "window_end", "total", "level", "timestamp"))


def latest_city_levels(windows: DataFrame) -> DataFrame:
    """Per city, level and timestamp of its window with the greatest end."""
    return latest_per_key(windows, ["city_code"], "window_end", ["level", "timestamp"])


def apply_city_levels(docs: DataFrame, windows: DataFrame, replace: bool = False) -> DataFrame:
    """City documents after updating level and timestamp from each city's latest window.

    A partial update keeps the document's other fields; ``replace`` swaps the
    whole document, leaving the other fields NULL.
    """
    return merge_upsert(docs, latest_city_levels(windows), ["city_code"], ["level", "timestamp"],
                        replace=replace)


def latest_cases(records: DataFrame) -> DataFrame:
    """Last writer wins: the most recently arrived decoded report per city."""
    decoded = distinct_records(decode_cases(records).filter(F.col("reject").isNull()))
    return latest_per_key(decoded, ["city_code"], "recv_seq", ["count", "timestamp"])


# ---------------------------------------------------------------- jobs on a folder of tables

def _cases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "case_log")


def city_risk_windows(spark: SparkSession, root: str) -> DataFrame:
    return city_windows(case_memberships(_cases(spark, root)))


def city_risk_documents(spark: SparkSession, root: str) -> DataFrame:
    """The city risk index after the stream consumed the whole case topic (partial updates)."""
    windows = city_windows(case_memberships(_cases(spark, root)))
    return apply_city_levels(read_table(spark, root, "city_risk_docs"), windows)


def city_risk_replaced(spark: SparkSession, root: str) -> DataFrame:
    windows = city_windows(case_memberships(_cases(spark, root)))
    return apply_city_levels(read_table(spark, root, "city_risk_docs"), windows, replace=True)


def late_case_report(spark: SparkSession, root: str) -> DataFrame:
    """Late window memberships, written to their own side table and read back."""
    members = case_memberships(_cases(spark, root))
    return written(spark, members.filter(F.col("late")).select("recv_seq", "window_start", "clock"),
                   "late_case_memberships")


def latest_case_per_city(spark: SparkSession, root: str) -> DataFrame:
    return latest_cases(_cases(spark, root))


def decoded_case_table(spark: SparkSession, root: str) -> DataFrame:
    """Leniently decoded case reports; reports that cannot be decoded go to a reject table."""
    dec = decode_cases(distinct_records(_cases(spark, root))).persist()
    good = dec.filter(F.col("reject").isNull()).select("recv_seq", "city_code", "count",
                                                       "timestamp")
    return with_side_output(spark, good, dec.filter(F.col("reject").isNotNull()).select(
        "recv_seq", "reject", "value"), "decoded_cases", source=dec)
