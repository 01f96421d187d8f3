"""From raw documents to packed training sequences, in stages that are each written and read again.

A stage takes ``(spark, docs, root)`` and returns the documents for the next one, with the columns it
got; the last returns the packed pieces.  ``root`` is the folder of tables that ``docs`` came from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import language, lines, packing, repeats, simhash
from eventlens.llm.jobs import WORD_VOCABULARY, tokenizer_path
from eventlens.llm.tables import stored, unused
from eventlens.session import prepare


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs`` from ``changed``, with the character count brought up to date."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language; those that are null or have no letter go."""
    model = language.learned(docs)
    if not model.languages:  # without labels no text can be told a language, but it still has one
        return docs.where(language.has_letter(F.col("text")))
    return docs.where(language.language_of(F.col("text"), model)["lang_pred"] != language.UNKNOWN)


def own_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the lines that many sources share."""
    return _with_text(docs, lines.without_boilerplate(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id.

    Rows with the same id are one document; rows without id stay, as none can be named the copy of another.
    """
    mark = unused(docs, "mark")
    first = (simhash.near_duplicates(docs).where("doc_id = component_id")
             .select("doc_id", F.lit(True).alias(mark)).distinct())
    return docs.join(first, "doc_id", "left").where(F.col(mark) | F.col("doc_id").isNull()).select(docs.columns)


def own_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the passages of 50 words or of 400 bytes or more that recur anywhere.

    A character of which only some bytes recur goes as a whole.  A text may end up empty.
    """
    found = repeats.without_repeats(docs, measures=(repeats.BYTES, repeats.WORDS))
    text = F.when(F.size("removed") == 0, F.col("text")).otherwise(_characters(F.col("kept")))
    return _with_text(docs, found.withColumn("text", text))


def _characters(kept: Column) -> Column:
    """Bytes as text; what is left of a character that was cut through is dropped."""
    return F.replace(F.make_valid_utf8(kept.cast("string")), F.lit("�"), F.lit(""))


def sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document's tokens, packed into sequences of 2048."""
    return packing.packed(packing.token_pieces(docs, tokenizer_path(WORD_VOCABULARY)), ["doc_id", "start"])


STAGES = [
    ("language", known_language),
    ("lines", own_lines),
    ("near duplicates", one_of_each),
    ("passages", own_passages),
    ("packing", sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed pieces of ``documents``; each stage's output is stored before the next begins."""
    docs = prepare(spark).read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
