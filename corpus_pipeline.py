"""Prepare a corpus for training: filter, remove near copies and secrets, mix sources, pack.

``STAGES`` lists the steps in order.  Each takes (spark, docs, folder) and returns a table that
is written before the next one starts; all but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limitledger.llm.balancing import balance_sources
from limitledger.llm.compression import with_compression_verdict
from limitledger.llm.near_duplicates import near_duplicates
from limitledger.llm.packing import pack_pieces, token_pieces
from limitledger.llm.secret_scan import labelled_samples, likelihood_ratios, without_secrets
from limitledger.llm.storage import stored
from limitledger.session import run_folder


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, longer if the table has such a column."""
    while name in docs.columns:
        name = f"_{name}"
    return name


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a hash of the whole row, which stands in for ``doc_id`` where that is null or
    repeated.  Only rows equal in every column share it, wherever and however often it is computed."""
    key = _free_name(docs, "_row")
    return docs.withColumn(key, F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])), key


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or compress unlike prose.

    Null and empty texts go; repeated rows are judged alike; all columns stay as they are."""
    verdict = _free_name(docs, "_verdict")
    return with_compression_verdict(docs, into=verdict).where(F.col(f"{verdict}.kept")).drop(verdict)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, equal rows included.

    Texts without words are copies of nothing and stay, as do documents without a ``doc_id``;
    of rows equal in every column one stays."""
    keyed, key = _keyed(docs)
    kept = near_duplicates(keyed, doc_id=key).where("kept").select(F.col("doc_id").alias(key)).distinct()
    # The join brings equal keys together, so the repeats are dropped without another shuffle.
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).drop(key)


def secret_removal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret in the texts by a mark; all rows stay, null texts as null, and
    ``n_chars`` follows the new texts."""
    return without_secrets(docs, likelihood_ratios(labelled_samples(docs))).withColumn("n_chars", F.length("text").cast("long"))


def source_mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and drop documents so that each source nears its share; copies are equal rows.

    A null source is a source of its own.  Rows that were equal before share their copies."""
    keyed, key = _keyed(docs)
    copies, turn = _free_name(keyed, "_copies"), _free_name(keyed, "_turn")
    taken = balance_sources(keyed, doc_id=key).groupBy(F.col("doc_id").alias(key)).agg(F.sum("copies").cast("int").alias(copies))
    once = keyed.join(taken.where(F.col(copies) > 0), key).dropDuplicates([key])
    return once.withColumn(turn, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*[F.col(f"`{c}`") for c in docs.columns])


def sequence_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 2048; a null text counts as empty."""
    pieces = token_pieces(docs).withColumn("piece", F.monotonically_increasing_id())
    return pack_pieces(stored(pieces), ["piece"]).drop("piece")


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_duplicate_removal),
    ("secret removal", secret_removal),
    ("source mixing", source_mixing),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed sequences."""
    docs, kept_in = spark.read.parquet(f"{folder}/documents.parquet"), run_folder(spark, "corpus")
    for turn, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{kept_in}/{turn}")
        docs = spark.read.parquet(f"{kept_in}/{turn}")
    return docs
