"""The archive of earlier closes: adding a close, and rebuilding reports from it.

The archive holds one table per extract with the columns that the reports read, sliced by
``close_date`` (see ``slices``).  The exposure history rebuilt from it is sliced in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limitledger.functions import coerce_amount, sum_or_zero, to_money
from limitledger.operators.limits import customer_limit_summary
from limitledger.operators.report import limit_exposure_report
from limitledger.plans.slices import CLOSE, committed, read_slices, write_slices
from limitledger.rules import DEFAULT_RULES, Rules
from limitledger.sources.extracts import ARCHIVES, EXTRACTS, archive_schema

HISTORY_TABLE = "exposure_history"

# Closes rebuilt and committed together: a run that stops loses at most the work on so many.
CLOSES_PER_COMMIT = 12


def report_by_close(archive: dict[str, DataFrame], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The exposure report of every archived close in one plan, with its ``close_date``.

    Every step of the report is keyed by close: repeated loans, limit versions, cards under a
    parent and unreadable amounts are judged within a close, as if each were reported alone.
    """
    by = (CLOSE,)
    summary = customer_limit_summary(archive["limit_archive"], rules, by)
    return limit_exposure_report(summary, *[archive[name] for name in list(ARCHIVES)[1:]], rules=rules, by=by)


def exposure_backfill(
    spark: SparkSession,
    archive: dict[str, DataFrame],
    root: str,
    closes: list[str] | None = None,
    closes_per_commit: int = CLOSES_PER_COMMIT,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild the exposure report of archived closes below ``root`` and return the history.

    Without ``closes``, every close of the limit archive that the history lacks is built, which
    also resumes a run that stopped.  Closes that are named are built anew and replace their
    slice; the others stay as they are.  A named close without limits becomes empty.  Only the
    list of closes, one value each, comes to the caller.
    """
    if closes is None:
        held = archive["limit_archive"].select(CLOSE).where(f"{CLOSE} IS NOT NULL").distinct()
        closes = [row[0] for row in held.join(committed(spark, root), CLOSE, "left_anti").collect()]
    closes = sorted(set(closes))
    for first in range(0, len(closes), closes_per_commit):
        group = closes[first : first + closes_per_commit]
        slices = {name: rows.filter(F.col(CLOSE).isin(group)) for name, rows in archive.items()}
        write_slices(spark, root, {HISTORY_TABLE: report_by_close(slices, rules)}, group)
    return read_slices(spark, root, HISTORY_TABLE, report_by_close(archive, rules).schema)


def archive_close(spark: SparkSession, root: str, extracts: dict[str, DataFrame], close_date: str) -> None:
    """Add the seven extracts to the archive as the close ``close_date``, or replace that close.

    Every row is kept as delivered, repeats included; the other closes are not touched, and
    the seven tables show the new close together."""
    rows = {
        name: extracts[archive.extract].select(*archive.columns).withColumn(CLOSE, F.lit(close_date))
        for name, archive in ARCHIVES.items()
    }
    write_slices(spark, root, rows, [close_date])


def start_archive(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> None:
    """Take over an archive kept in plain tables: all of their closes become slices below ``root``."""
    closes = None
    for rows in tables.values():
        closes = rows.select(CLOSE) if closes is None else closes.union(rows.select(CLOSE))
    write_slices(spark, root, tables, [row[0] for row in closes.distinct().collect()])


def read_archive(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The seven archive tables with their committed closes."""
    return {name: read_slices(spark, root, name, archive_schema(name)) for name in ARCHIVES}


def archive_inventory(archive: dict[str, DataFrame]) -> DataFrame:
    """Per archive table and close: rows, distinct contracts and the sum of the readable amounts,
    sign and currency as delivered."""
    stacked = None
    for name, rows in archive.items():
        extract = EXTRACTS[ARCHIVES[name].extract]
        shaped = rows.select(
            F.lit(name).alias("table_name"), CLOSE, F.col(extract.contract).alias("contract"),
            coerce_amount(F.col(extract.amount)).alias("amount"),
        )
        stacked = shaped if stacked is None else stacked.unionByName(shaped)
    return stacked.groupBy("table_name", CLOSE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("contract").alias("contracts"),
        to_money(sum_or_zero(F.col("amount"))).alias("amount"),
    )
