"""Exact deduplication of texts as a stream, with DataFrame functions only.

The stream keeps one entry per text for ever, in Spark's state store on disk: the digest, the id of the
row that stays, the file and row where its text lies, and how many rows had it.  New files can
arrive at any time; a restarted stream goes on where it stopped.  A digest is only a hint: rows
that hit an entry are compared with the whole text that it locates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.tables import stored
from eventlens.streaming.runner import run_available

#: A text with more rows than this, and than a thousandth of all rows, is compared in several tasks.
CROWD = 1_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """Texts that agree in this are equal: A-Z in lower case, null as the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def location() -> Column:
    """Where a row of Parquet files lies: ``file`` and ``row`` in it."""
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


class SeenTexts:
    """What the stream over a folder of Parquet files remembers, under ``work`` in the shared folder."""

    def __init__(self, spark: SparkSession, work: str, id_col: str = "doc_id", text_col: str = "text",
                 digest: Callable[[Column], Column] = sha256):
        self.spark, self.work, self.digest = spark, work, digest
        self.id_col, self.text_col = id_col, text_col

    def rows(self, docs: DataFrame) -> DataFrame:
        """``digest``, ``id``, ``location`` and ``text`` (normalised) of rows read from Parquet files."""
        text = normalised(F.col(self.text_col))
        return docs.select(self.digest(text).alias("digest"), F.col(self.id_col).alias("id"),
                           location().alias("location"), text.alias("text"))

    def take_in(self, path: str) -> None:
        """Read the files at ``path`` that no earlier call has read."""
        schema = self.spark.read.parquet(path).schema
        seen = (self.rows(self.spark.readStream.schema(schema).parquet(path)).groupBy("digest")
                .agg(F.max(F.struct("id", "location")).alias("stays"), F.count(F.lit(1)).alias("members")))
        writer = seen.writeStream.outputMode("update").foreachBatch(
            lambda changed, batch: changed.write.mode("overwrite").parquet(f"{self.work}/entries/batch={batch}"))
        run_available(writer, f"{self.work}/checkpoint")

    def entries(self) -> DataFrame:
        """The newest entry of each digest."""
        changes = self.spark.read.parquet(f"{self.work}/entries")
        return (changes.groupBy("digest").agg(F.max_by(F.struct("stays", "members"), "batch").alias("last"))
                .select("digest", "last.*"))

    def _met(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The rows of ``docs`` next to their entries, and how many pieces each large group is dealt into."""
        entries = stored(self.entries(), "entries")
        least = F.lit(max(CROWD, (entries.agg(F.sum("members")).first()[0] or 0) // 1000))
        # a group that is cut holds over a thousandth of all rows, so there are fewer than a thousand
        crowds = entries.where(F.col("members") > least).select("digest", F.ceil(F.col("members") / least).alias("pieces"))
        pieces = F.coalesce("pieces", F.lit(1))
        rows = (self.rows(docs).join(F.broadcast(crowds), "digest", "left")
                .withColumn("piece", F.pmod(F.xxhash64("location.row", "location.file"), pieces)).drop("pieces"))
        spread = (entries.join(F.broadcast(crowds), "digest", "left")
                  .withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1))).drop("pieces"))
        met = rows.join(spread, ["digest", "piece"]).withColumn("text", F.when(F.col("members") > 1, F.col("text")))
        return stored(met, "met"), crowds

    def verdicts(self, docs: DataFrame) -> DataFrame:
        """Every row of ``docs`` (read from files that were taken in) with the row that stays for its text.

        Returns the id column, ``keep_id``, ``group_size``, ``kept`` (true for one row of each group, that with the
        largest id) and ``digest``.  Null and empty texts are equal.  Rows may repeat; null ids come before all others.
        """
        met, crowds = self._met(docs)
        hits = met.where("members > 1")
        located = (hits.where("location = stays.location").select("digest", F.col("text").alias("whole"))
                   .join(F.broadcast(crowds), "digest", "left")
                   .withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("pieces", F.lit(1)) - 1)))
                   .drop("pieces"))
        clashes = stored(hits.join(located, ["digest", "piece"]).where("text != whole").select("digest").distinct(), "clashes")
        if not clashes.isEmpty():  # different texts with one digest: their groups are made from the texts themselves
            rows = met.join(clashes, "digest", "left_semi").select("digest", "piece", "id", "location", "text")
            groups = rows.groupBy("digest", "text").agg(
                F.max(F.struct("id", "location")).alias("stays"), F.count(F.lit(1)).alias("members"))
            regrouped = rows.join(groups, ["digest", "text"])
            met = met.join(clashes, "digest", "left_anti").unionByName(regrouped.select(met.columns))
        return met.select(F.col("id").alias(self.id_col), F.col("stays.id").alias("keep_id"),
                          F.col("members").alias("group_size"),
                          (F.col("location") == F.col("stays.location")).alias("kept"), "digest")
