"""The daily close: seven statement files to the published limit summary and exposure report.

Steps, each safe to rerun for the same statement date:

1. check every file's header for its required columns, failing before any write;
2. parse every file once, into working tables under the session's checkpoint folder;
3. write the quarantine of rows failing validation, the limit summary and, from the written
   summary, the exposure report, each into a folder of this run beside those of earlier runs;
4. commit: one row naming the run is added to the marker table ``_published``.

Readers (``published``, ``read_published``) take each date from the run committed last, so the
three tables of a close become visible together.  Until then, and after a run that stopped at
any point, they see the close before it.  Folders of earlier runs stay until they are archived.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limitledger.operators.audits import statement_quarantine
from limitledger.operators.limits import SUMMARY_COLUMNS, customer_limit_summary
from limitledger.operators.report import REPORT_COLUMNS, limit_exposure_report
from limitledger.sources.delimited import normalize_columns, read_header, require_columns, scan_statement
from limitledger.sources.extracts import EXTRACTS
from limitledger.session import run_folder
from limitledger.sources.sinks import read_snapshots

SUMMARY_TABLE = "limit_summary"
REPORT_TABLE = "exposure_report"
QUARANTINE_TABLE = "quarantine"
MARKER_TABLE = "_published"
RUN = "close_run"


def check_statement_files(spark: SparkSession, files: dict[str, str], delimiter: str = "$") -> None:
    """Fail naming the first missing file or required column."""
    for name, extract in EXTRACTS.items():
        if name not in files:
            raise ValueError(f"no statement file given for {name}")
        require_columns(read_header(spark, files[name], delimiter), extract.required, name)


def scan_statements(
    spark: SparkSession, files: dict[str, str], delimiter: str = "$", multi_line: bool = True
) -> dict[str, DataFrame]:
    """The seven statements as text frames with normalised column names, parsed once and kept
    as Parquet; optional columns absent from a file are added as nulls."""
    folder = run_folder(spark, "close-statements")

    def parse(name: str) -> DataFrame:
        extract = EXTRACTS[name]
        frame = normalize_columns(scan_statement(spark, files[name], delimiter, multi_line))
        missing = [c for c in extract.columns if c not in frame.columns]
        frame = frame.withColumns({c: F.lit(None).cast("string") for c in missing}) if missing else frame
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # Small statements have few files, each read by one task: together they fill the cluster.
    with ThreadPoolExecutor(len(EXTRACTS)) as pool:
        return dict(zip(EXTRACTS, pool.map(parse, EXTRACTS)))


def daily_exposure_close(
    spark: SparkSession,
    files: dict[str, str],
    snapshot_date: dt.date,
    warehouse: str,
    delimiter: str = "$",
    multi_line: bool = True,
) -> DataFrame:
    """Run the close for ``snapshot_date`` and return the published report of that date.

    ``files`` maps each extract name to its delimited file or folder; ``warehouse`` is the
    folder holding the published ``limit_summary``, ``exposure_report`` and ``quarantine``
    tables, each partitioned by ``snapshot_date`` and run.  ``multi_line`` is as in
    ``scan_statement``.
    """
    check_statement_files(spark, files, delimiter)
    statements = scan_statements(spark, files, delimiter, multi_line)
    root = warehouse.rstrip("/")
    run = f"run-{uuid.uuid4().hex}"

    def stage(rows: DataFrame, table: str) -> DataFrame:
        folder = f"{root}/{table}/snapshot_date={snapshot_date.isoformat()}/{RUN}={run}"
        rows.write.parquet(folder)
        return spark.read.parquet(folder)

    stage(statement_quarantine(statements), QUARANTINE_TABLE)
    summary = stage(customer_limit_summary(statements["limit_extract"]), SUMMARY_TABLE)
    stage(
        limit_exposure_report(
            summary,
            statements["loan_extract"],
            statements["overdraft_extract"],
            statements["overdue_extract"],
            statements["card_extract"],
            statements["guarantee_extract"],
            statements["lc_extract"],
        ),
        REPORT_TABLE,
    )
    marker = spark.range(1).select(
        F.lit(run).alias(RUN), F.lit(snapshot_date).alias("snapshot_date"), F.current_timestamp().alias("committed_at")
    )
    marker.write.mode("append").parquet(f"{root}/{MARKER_TABLE}")
    return published(spark, warehouse, REPORT_TABLE, snapshot_date, list(REPORT_COLUMNS))


def read_published(spark: SparkSession, warehouse: str, table: str, columns: list[str]) -> DataFrame:
    """Every date of a published table, each from the run committed last.

    The marker gives one row per close date, so it is broadcast."""
    root = warehouse.rstrip("/")
    rows = read_snapshots(spark, f"{root}/{table}", columns + [RUN, "snapshot_date"])
    commits = spark.read.parquet(f"{root}/{MARKER_TABLE}")
    latest = commits.groupBy("snapshot_date").agg(F.max_by(RUN, F.struct("committed_at", RUN)).alias(RUN))
    committed = rows.join(F.broadcast(latest), ["snapshot_date", RUN], "left_semi")
    return committed.select(*columns, "snapshot_date")


def published(spark: SparkSession, warehouse: str, table: str, snapshot_date: dt.date, columns: list[str]) -> DataFrame:
    """One committed date of a published table (partition-pruned read)."""
    rows = read_published(spark, warehouse, table, columns)
    return rows.filter(F.col("snapshot_date") == F.lit(snapshot_date))
