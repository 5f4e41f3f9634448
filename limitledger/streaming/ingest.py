"""Streaming ingestion of delimited loan statement files landing in a folder.

Files are read as they appear (the source's checkpoint records which files each
micro-batch took, so a restart continues with unseen files only), typed with the same
layout as batch ingestion and written by the Parquet file sink, whose commit log makes
each file's rows appear exactly once in the target table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from limitledger.sources.delimited import MISSING_MARK
from limitledger.sources.ingest import read_typed, type_statement
from limitledger.sources.extracts import extract_schema


def start_statement_ingest(
    spark: SparkSession,
    watch_folder: str,
    extract_name: str,
    table_path: str,
    checkpoint: str,
    delimiter: str = "$",
    max_files_per_trigger: int = 4,
    multi_line: bool = True,
) -> StreamingQuery:
    """Type every delimited file landing in ``watch_folder`` into ``table_path`` (partitioned
    by statement date).  Files must carry the extract's header; a header that does not
    match the extract's columns fails the query.  Runs until the files present are done.
    ``multi_line`` allows quoted line breaks, at the price of one task per file."""
    raw = (
        spark.readStream.schema(extract_schema(extract_name))
        .options(
            header=True,
            sep=delimiter,
            quote='"',
            escape='"',
            multiLine=multi_line,
            enforceSchema=False,
            maxFilesPerTrigger=max_files_per_trigger,
        )
        .csv(watch_folder)
    )
    text = raw.select(
        [
            F.when(F.col(c).isNull(), F.lit("")).when(F.col(c) == MISSING_MARK, F.lit(None)).otherwise(F.col(c)).alias(c)
            for c in raw.columns
        ]
    )
    typed, _ = type_statement(text, extract_name)
    return (
        typed.writeStream.format("parquet")
        .partitionBy("statement_date")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(table_path)
    )


def read_ingested(spark: SparkSession, table_path: str, extract_name: str) -> DataFrame:
    return read_typed(spark, table_path, extract_name)
