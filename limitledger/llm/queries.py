"""The corpus operators applied to a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limitledger.llm.balancing import balance_sources
from limitledger.llm.compression import with_compression_verdict
from limitledger.llm.cross_entropy import loss_differences
from limitledger.llm.language import train_language_model, with_language
from limitledger.llm.near_duplicates import near_duplicates
from limitledger.llm.nearest import nearest_vectors, usable_vectors
from limitledger.llm.packing import pack_pieces, token_pieces
from limitledger.llm.personal_data import candidate_spans, estimate_reliability, find_personal_data, personal_data_report
from limitledger.llm.repeats import without_repeats
from limitledger.llm.secret_scan import find_secrets, labelled_samples, likelihood_ratios, secret_report
from limitledger.llm.storage import stored


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def compression_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and the compression verdict of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return with_compression_verdict(docs).select("doc_id", "verdict.*")


def balanced_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix balanced over the sources takes from every document."""
    mixed = balance_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    pieces = token_pieces(_table(spark, folder, "documents"))
    digests = pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens")
    return pack_pieces(stored(digests), ["doc_id", "start"])


def detected_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out")
    )
    model = train_language_model(docs.where(~F.col("held_out")))
    return with_language(docs.drop("lang"), model).select("doc_id", "held_out", "language.*")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near copies of every document."""
    return near_duplicates(_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and random-looking tokens in every document."""
    docs = _table(spark, folder, "documents")
    return secret_report(find_secrets(docs, likelihood_ratios(labelled_samples(docs))))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses, card and telephone numbers in every document."""
    spans = stored(candidate_spans(_table(spark, folder, "documents")))
    return personal_data_report(find_personal_data(spans, estimate_reliability(spans)))


def good_text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How closely every document resembles those labelled as good text."""
    good = _table(spark, folder, "labels").where("quality = 1")
    return loss_differences(_table(spark, folder, "documents"), good)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = stored(usable_vectors(_table(spark, folder, "embeddings")))
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages from earlier ones."""
    cut = without_repeats(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
