"""The operators over whole tables: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelview.llm import archives, byte_tokens, filter_audit, packing, quality, sampling, simhash, templates, vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint (hex) and its near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), radius=2, width=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens, with a checksum of its ids."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its number of near-duplicates and its group."""
    return vectors.near_duplicate_vectors(_table(spark, folder, "embeddings"), threshold=0.9)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fixed third of the doc_ids teaches nothing and can measure the model."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    network = quality.fit(docs, _table(spark, folder, "labels").where(~held_out))
    return quality.with_quality(docs.select("doc_id", "text"), network).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """One sampled segmentation of every document, and whether decoding gives the text back."""
    model = tokenizer_path("piece_bpe_32k.model")
    docs = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    decoded = sampling.with_decoded_pieces(sampling.with_sampled_pieces(docs, model), model)
    return decoded.select(
        "doc_id", F.size("pieces").alias("n_pieces"), "pieces", (F.col("decoded") == F.col("text")).alias("lossless")
    )


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that recur across unrelated documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return templates.drop_recurring_lines(docs)


def archived_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its WARC record reads back, in order of URL key and time."""
    history = archives.capture_history(_table(spark, folder, "pages"))
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return history.select(*first, *[c for c in history.columns if c not in first])


def byte_level_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of byte-level BPE ids, with digests of the ids and of the bytes that they decode to."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    docs = byte_tokens.with_token_ids(_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    return byte_tokens.with_decoded_bytes(docs.drop("text"), ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove in each language, in every order of application."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
