"""Typed ingestion of statement files with required-column checks and a quarantine.

A file is checked against its extract's required columns before any row is read.  Rows are
then typed by one declarative spec per extract; a value that does not type is null in the
typed table and the row is also written to the quarantine with the failing column.  The
typed table is partitioned by statement date and a rerun replaces it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limitledger.functions import coerce_amount, normalize_customer_key, parse_statement_date, parse_ymd_date
from limitledger.sources.delimited import normalize_columns, read_header, require_columns, scan_statement
from limitledger.sources.extracts import EXTRACTS

TEXT, KEY, MONEY, MDY, YMD, INT = "text", "key", "money", "mdy", "ymd", "int"

# Typed layout per extract: output column, kind, source column.
TYPED_LAYOUT: dict[str, tuple[tuple[str, str, str], ...]] = {
    "limit_extract": (
        ("statement_date", MDY, "txn_date"),
        ("limit_id", TEXT, "limit_id"),
        ("customer_id", KEY, "liability_number"),
        ("amount", MONEY, "internal_amount"),
        ("available", MONEY, "avail_amt"),
        ("expiry_date", TEXT, "expiry_date"),
        ("reducing_limit", TEXT, "reducing_limit"),
        ("date_time", TEXT, "date_time"),
        ("currency", TEXT, "currency"),
        ("approval_date", YMD, "approval_date"),
        ("note", TEXT, "note"),
    ),
    "loan_extract": (
        ("statement_date", MDY, "txn_date"),
        ("customer_id", KEY, "customer"),
        ("co_code", TEXT, "co_code"),
        ("vn_full_name", TEXT, "vn_full_name"),
        ("limit_refference", TEXT, "limit_refference"),
        ("ld_id", TEXT, "ld_id"),
        ("amount", MONEY, "amount_lcy"),
        ("value_date", YMD, "value_date"),
        ("maturity_date", YMD, "maturity_date"),
    ),
    "overdraft_extract": (
        ("statement_date", MDY, "mov_date"),
        ("customer_id", KEY, "customer"),
        ("co_code", TEXT, "co_code"),
        ("account_title_1", TEXT, "account_title_1"),
        ("so_taikhoan", TEXT, "so_taikhoan"),
        ("working_balance", MONEY, "working_balance"),
        ("currency", TEXT, "currency"),
    ),
    "overdue_extract": (
        ("statement_date", MDY, "txn_date"),
        ("customer_id", KEY, "customer"),
        ("co_code", TEXT, "co_code"),
        ("vn_full_name", TEXT, "vn_full_name"),
        ("limit_refference", TEXT, "limit_refference"),
        ("ld_id", TEXT, "ld_id"),
        ("amount", MONEY, "amount_lcy"),
        ("overdue_days", INT, "overdue_days"),
    ),
    "card_extract": (
        ("statement_date", MDY, "txn_date"),
        ("customer_id", KEY, "cif"),
        ("branch_code_t24", TEXT, "branch_code_t24"),
        ("contract_name", TEXT, "contract_name"),
        ("visa_contract", TEXT, "visa_contract"),
        ("current_bal", MONEY, "current_bal"),
        ("card_type", TEXT, "card_type"),
    ),
    "guarantee_extract": (
        ("statement_date", MDY, "txn_date"),
        ("customer_id", KEY, "customer"),
        ("md_id", TEXT, "md_id"),
        ("guarantee_type", TEXT, "guarantee_type"),
        ("currency", TEXT, "currency"),
        ("principal_amount", MONEY, "principal_amount"),
        ("remaining_vnd", MONEY, "giatri_con_lai_quydoi"),
        ("limit_reference", TEXT, "limit_reference"),
        ("expiry_date", YMD, "expiry_date"),
    ),
    "lc_extract": (
        ("customer_id", KEY, "cif_id"),
        ("os_lc_amount", MONEY, "os_lc_amount"),
        ("contract_ccy", TEXT, "contract_ccy"),
        ("credit_line", TEXT, "credit_line"),
        ("lc_number", TEXT, "lc_number"),
        ("lc_type", TEXT, "lc_type"),
        ("issue_date", YMD, "issue_date"),
    ),
}


def _typed(kind: str, raw: Column) -> Column:
    if kind == MDY:
        return parse_statement_date(raw)
    if kind == YMD:
        return parse_ymd_date(raw)
    if kind == MONEY:
        return coerce_amount(raw)
    if kind == KEY:
        return normalize_customer_key(raw)
    if kind == INT:
        return F.when(raw.rlike(r"^[0-9]+\z"), raw.try_cast("int"))
    return raw


def type_statement(raw: DataFrame, extract_name: str) -> tuple[DataFrame, DataFrame]:
    """Typed rows and quarantine rows of one extract's text rows (normalised column names).

    Columns absent from the file are null.  A value is untypable when its text is present
    and not blank but its typed value is null; such rows appear in the quarantine once per
    failing column with the column name and the raw text.
    """
    layout = TYPED_LAYOUT[extract_name]
    present = set(raw.columns)

    def source(col: str) -> Column:
        return F.col(col) if col in present else F.lit(None).cast("string")

    failures = []
    typed_cols = []
    for out, kind, col in layout:
        raw_value = source(col)
        value = _typed(kind, raw_value)
        typed_cols.append(value.alias(out))
        if kind in (MDY, YMD, MONEY, INT):
            failed = raw_value.isNotNull() & (F.trim(raw_value) != "") & value.isNull()
            failures.append(F.when(failed, F.struct(F.lit(col).alias("column_name"), raw_value.alias("raw_value"))))
    typed = raw.select(*typed_cols)
    flagged = raw.withColumn("_failures", F.filter(F.array(*failures), lambda f: f.isNotNull()))
    quarantine = (
        flagged.filter(F.size("_failures") > 0)
        .select(F.lit(extract_name).alias("table_name"), F.explode("_failures").alias("_failure"), *raw.columns)
        .select("table_name", "_failure.column_name", "_failure.raw_value", *raw.columns)
    )
    return typed, quarantine


def typed_columns(extract_name: str) -> list[str]:
    return [out for out, _, _ in TYPED_LAYOUT[extract_name]]


def ingest_statement(
    spark: SparkSession,
    path: str,
    extract_name: str,
    table_path: str,
    quarantine_path: str,
    delimiter: str = "$",
    multi_line: bool = True,
) -> DataFrame:
    """Check, type and write one statement file; return the typed table as written.

    Fails naming a missing required column before reading rows and before writing
    anything.  The typed table is partitioned by ``statement_date`` (letters of credit have
    no statement date and are written unpartitioned); a rerun replaces table and quarantine.
    ``multi_line`` is as in ``scan_statement``.
    """
    require_columns(read_header(spark, path, delimiter), EXTRACTS[extract_name].required, extract_name)
    raw = normalize_columns(scan_statement(spark, path, delimiter, multi_line))
    typed, quarantine = type_statement(raw, extract_name)
    writer = typed.write.mode("overwrite")
    if "statement_date" in typed.columns:
        writer = writer.partitionBy("statement_date")
    writer.parquet(table_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    return read_typed(spark, table_path, extract_name)


def read_typed(spark: SparkSession, table_path: str, extract_name: str) -> DataFrame:
    """A typed table written by ``ingest_statement``, columns in layout order."""
    table = spark.read.parquet(table_path)
    cols = []
    for out, kind, _ in TYPED_LAYOUT[extract_name]:
        column = F.col(out)
        if kind in (MDY, YMD):
            column = column.cast("date")
        cols.append(column.alias(out))
    return table.select(*cols)
