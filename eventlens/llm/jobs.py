"""The corpus operators applied to a folder of tables, as functions of ``(spark, root)``.

Each job runs over its whole table and reduces the operator's output to ids, counts
and checksums that are easy to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import (alignment, embeddings, language, lines, packing, pieces, quality, repeats, sharding, simhash,
                           toxicity, whitening)
from eventlens.llm.exact import SeenTexts
from eventlens.llm.tables import held_out, stored
from eventlens.session import new_work_dir, prepare
from eventlens.sources.topics import stream_path

SHARDS = 40
WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{root}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in a global shuffle over 40 shards whose row counts differ by one at most."""
    text = F.col("text").cast("binary")
    docs = table(spark, root, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("").cast("binary"))).alias("text_crc32"), F.lit("rows").alias("law"))
    placed = sharding.into_shards(docs, SHARDS, ["doc_id", "text_crc32", "size"])
    return placed.withColumn("grown_shard", F.lit(None).cast("int"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash (16 hex digits) and near-duplicate group, named by its smallest id."""
    found = simhash.near_duplicates(table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's number of near-duplicates and its group; one vector of each group is kept."""
    return embeddings.near_duplicate_vectors(table(spark, root, "embeddings"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each tokenised document lies in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(table(spark, root, "documents"), tokenizer_path(WORD_VOCABULARY))
    digests = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.packed(digests, ["doc_id", "start", "ids_crc32"])


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the lines that ten or more sources share, and how many were cut."""
    found = lines.without_boilerplate(table(spark, root, "documents"))
    return found.select("doc_id", "source", "text", "lines_removed", "only_boilerplate")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text measures and whether it is good enough to keep."""
    return quality.judged(table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score, and whether it was kept out of training."""
    docs = table(spark, root, "documents")
    found = toxicity.scored(docs, toxicity.learned(docs, table(spark, root, "labels")))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language and its spans, and whether it was kept out of training."""
    docs = table(spark, root, "documents")
    found = language.language_of(F.col("text"), language.learned(docs))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.*")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SentencePiece ids, and the checksum of the text that they decode to."""
    model = tokenizer_path(PIECE_MODEL)
    found = pieces.encoded(table(spark, root, "documents"), model)
    text = F.crc32(pieces.decoded(F.col("ids"), model).cast("binary"))
    return found.select("doc_id", F.size("ids").alias("n_ids"), text.alias("decoded_crc32"), "ids")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once all passages of 400 bytes that recur anywhere are gone."""
    found = repeats.without_repeats(table(spark, root, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How two vocabularies' tokens meet in every document, and how usual the links between their ids are."""
    found = alignment.aligned(table(spark, root, "documents"), tokenizer_path(BYTE_VOCABULARY),
                              tokenizer_path(PIECE_MODEL), links=("pair",), closing_only=True)
    slim = stored(found.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.size("a_ids").cast("long").alias("n_a"),
        F.size("b_ids").cast("long").alias("n_b"), F.size("links.pair").cast("long").alias("n_links"),
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"),
        F.col("links.pair").alias("pairs")), "aligned")
    rated = alignment.rated(slim, "row", "pairs")
    return slim.drop("pairs").join(rated, "row", "left").select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links",  # each group ends with one link
        F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"), "groups_sha256")


def distinct_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays for its text, capital letters A-Z aside."""
    docs = table(spark, root, "documents")
    seen = SeenTexts(spark, new_work_dir(spark, "seen-texts"))
    seen.take_in(stream_path(root, "documents"))
    return seen.verdicts(docs).select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The eight main components of every vector, whitened: one row per vector and component."""
    found = whitening.whitened(table(spark, root, "embeddings"))
    number = F.posexplode(F.arrays_zip("whitened", "explained"))
    return (found.select("vec_id", "n", F.expr("try_cast(deviation AS long)").alias("deviation"), "identity_error", number)
            .select("vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", "col.whitened", "col.explained",
                    "identity_error"))
