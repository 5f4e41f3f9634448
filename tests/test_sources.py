"""Delimited scans, typed ingestion, the report sink, the daily close and history merges."""

import datetime as dt
import os
import tempfile
import threading
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter
from golden import LCS, LIMITS, LOANS, OVERDRAFTS, OVERDUE, CARDS, GUARANTEES, REPORT, SUMMARY, as_decimal_rows

from limitledger.plans.close import daily_exposure_close, published, scan_statements
from limitledger.plans.history import merge_snapshot
from limitledger.operators.limits import SUMMARY_COLUMNS
from limitledger.operators.report import REPORT_COLUMNS
from limitledger.sources.delimited import MissingColumnError, normalize_columns, scan_statement
from limitledger.sources.ingest import ingest_statement
from limitledger.sources.sinks import read_report, sink_report

# Made-up loan lines: a name holding the delimiter, a quote and a line break, padded text,
# a missing value (NA), a blank field and the literal word null.
LOAN_FILE = (
    "txn_date$customer$co_code$vn_full_name$limit_refference$ld_id$amount_lcy$value_date$maturity_date\n"
    '04/29/2026$001000000001$VN0010001$"Công ty ""A$B""\nchi nhánh"$ 1000.01$LD0000000001$1500.5$20250101$20300101\n'
    "04/29/2026$NA$VN0010002$  PADDED  $$LD0000000002$null$2025013$20301301\n"
    "\n"
    "n/a$0$VN0010003$x$2000.01$LD0000000003$1,500$NA$20300101\n"
)


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="limitledger-src-")


def test_scan_keeps_text_exactly(spark, folder):
    rows = scan_statement(spark, _write(folder, "loans.txt", LOAN_FILE)).collect()
    assert len(rows) == 3
    assert rows[0]["vn_full_name"] == 'Công ty "A$B"\nchi nhánh'
    assert rows[0]["limit_refference"] == " 1000.01"
    assert rows[1]["customer"] is None and rows[1]["limit_refference"] == "" and rows[1]["amount_lcy"] == "null"
    assert rows[1]["vn_full_name"] == "  PADDED  "


def test_ingest_types_rows_and_quarantines_untypable_values(spark, folder):
    path = _write(folder, "loans.txt", LOAN_FILE)
    typed = ingest_statement(spark, path, "loan_extract", f"{folder}/typed", f"{folder}/quarantine")
    got = {r["ld_id"]: r for r in typed.collect()}
    assert got["LD0000000001"]["customer_id"] == "1000000001"
    assert got["LD0000000001"]["amount"] == Decimal("1500.5000")
    assert got["LD0000000001"]["statement_date"] == dt.date(2026, 4, 29)
    assert got["LD0000000002"]["value_date"] is None and got["LD0000000002"]["maturity_date"] is None
    assert got["LD0000000003"]["statement_date"] is None and got["LD0000000003"]["amount"] is None
    failures = {(r["ld_id"], r["column_name"]) for r in spark.read.parquet(f"{folder}/quarantine").collect()}
    assert failures == {
        ("LD0000000002", "amount_lcy"), ("LD0000000002", "value_date"), ("LD0000000002", "maturity_date"),
        ("LD0000000003", "txn_date"), ("LD0000000003", "amount_lcy"),
    }
    again = ingest_statement(spark, path, "loan_extract", f"{folder}/typed", f"{folder}/quarantine")
    assert again.count() == 3


def test_ingest_fails_naming_a_missing_column_and_writes_nothing(spark, folder):
    path = _write(folder, "loans.txt", LOAN_FILE.replace("amount_lcy", "amount"))
    with pytest.raises(MissingColumnError, match="amount_lcy"):
        ingest_statement(spark, path, "loan_extract", f"{folder}/typed", f"{folder}/quarantine")
    assert not os.path.exists(f"{folder}/typed")


def _golden_files(folder):
    texts = {
        "limit_extract": LIMITS, "loan_extract": LOANS, "overdraft_extract": OVERDRAFTS, "overdue_extract": OVERDUE,
        "card_extract": CARDS, "guarantee_extract": GUARANTEES, "lc_extract": LCS,
    }
    return {name: _write(folder, f"{name}.txt", text + "\n") for name, text in texts.items()}


def test_daily_close_publishes_one_clean_snapshot_on_rerun(spark, folder):
    files = _golden_files(folder)
    day = dt.date(2026, 4, 29)
    warehouse = f"{folder}/warehouse"
    daily_exposure_close(spark, files, day, warehouse)
    report = daily_exposure_close(spark, files, day, warehouse)
    assert sorted((tuple(r)[:-1] for r in report.collect()), key=repr) == sorted(as_decimal_rows(REPORT), key=repr)
    summary = published(spark, warehouse, "limit_summary", day, list(SUMMARY_COLUMNS))
    assert sorted((tuple(r)[:-1] for r in summary.collect()), key=repr) == sorted(as_decimal_rows(SUMMARY), key=repr)


def test_daily_close_parses_all_statements_at_the_same_time(spark, folder, monkeypatch):
    all_seven = threading.Barrier(7, timeout=60)
    write = DataFrameWriter.parquet

    def meet(self, path, *args, **kwargs):
        all_seven.wait()
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", meet)
    frames = scan_statements(spark, _golden_files(folder))
    assert len(frames) == 7 and frames["loan_extract"].count() == len(LOANS.splitlines()) - 1


@pytest.mark.parametrize("stopped_at", ["quarantine", "limit_summary", "exposure_report", "_published"])
def test_a_stopped_rerun_leaves_the_earlier_close_in_view(spark, folder, monkeypatch, stopped_at):
    files = _golden_files(folder)
    day = dt.date(2026, 4, 29)
    warehouse = f"{folder}/warehouse"
    daily_exposure_close(spark, files, day, warehouse)
    write = DataFrameWriter.parquet

    def stop(self, path, *args, **kwargs):
        if f"{warehouse}/{stopped_at}" in path:
            raise RuntimeError("stopped")
        return write(self, path, *args, **kwargs)

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(DataFrameWriter, "parquet", stop)
        daily_exposure_close(spark, files, day, warehouse)
    report = published(spark, warehouse, "exposure_report", day, list(REPORT_COLUMNS)).collect()
    assert sorted((tuple(r)[:-1] for r in report), key=repr) == sorted(as_decimal_rows(REPORT), key=repr)
    assert published(spark, warehouse, "limit_summary", day, list(SUMMARY_COLUMNS)).count() == len(SUMMARY)


def test_files_without_quoted_line_breaks_are_read_in_parallel(spark, folder):
    lines = "".join(f"{i}$name {i}\n" for i in range(2000))
    path = _write(folder, "plain.txt", "customer$CUSTOMER\n" + lines)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        whole, split = [normalize_columns(scan_statement(spark, path, multi_line=m)) for m in (True, False)]
        assert whole.columns == split.columns == ["customer", "customer_2"]
        assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
        assert sorted(whole.collect()) == sorted(split.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_report_keeps_blanks_spaces_and_nulls_apart(spark, folder):
    keys = [" 1000 ", "", None, "a,b"]
    sink_report(spark.createDataFrame([(k, "x") for k in keys], "customer_id string, v string"), f"{folder}/out")
    assert {r["customer_id"] for r in read_report(spark, f"{folder}/out").collect()} == set(keys)


def test_merging_an_empty_snapshot_empties_its_date_only(spark, folder):
    rows = spark.createDataFrame([("1", Decimal("5"))], "customer_id string, amount decimal(24,4)")
    for day, new in ((28, rows), (29, rows), (29, rows.filter("amount > 9"))):
        merged = merge_snapshot(spark, f"{folder}/history", new, dt.date(2026, 4, day), ["customer_id", "amount"])
    assert [r["snapshot_date"] for r in merged.collect()] == [dt.date(2026, 4, 28)]


def test_daily_close_fails_naming_a_missing_column(spark, folder):
    files = _golden_files(folder)
    files["card_extract"] = _write(folder, "cards.txt", CARDS.replace("CURRENT_BAL", "BALANCE") + "\n")
    with pytest.raises(MissingColumnError, match="current_bal"):
        daily_exposure_close(spark, files, dt.date(2026, 4, 29), f"{folder}/warehouse")
    assert not os.path.exists(f"{folder}/warehouse")


def test_sink_writes_plain_amounts_and_replaces_the_folder(spark, folder):
    df = spark.createDataFrame(
        [("1", Decimal("123456789012345.5"), None), ("2", Decimal("0.0001"), Decimal("-7"))],
        "customer_id string, a decimal(24,4), b decimal(24,4)",
    )
    target = f"{folder}/out"
    sink_report(df.limit(0), target)
    sink_report(df, target)
    back = {r["customer_id"]: r for r in read_report(spark, target).collect()}
    assert back["1"]["a"] == "123456789012345.5000" and back["1"]["b"] is None
    assert back["2"]["a"] == "0.0001" and back["2"]["b"] == "-7.0000"
    assert len(back) == 2


def test_history_merge_replaces_one_date_and_is_idempotent(spark, folder):
    rows = spark.createDataFrame([("1", Decimal("5")), ("2", Decimal("6"))], "customer_id string, amount decimal(24,4)")
    history = f"{folder}/history"
    merge_snapshot(spark, history, rows, dt.date(2026, 4, 28), ["customer_id", "amount"])
    merge_snapshot(spark, history, rows.filter("customer_id = '1'"), dt.date(2026, 4, 29), ["customer_id", "amount"])
    once = merge_snapshot(spark, history, rows.filter("customer_id = '2'"), dt.date(2026, 4, 29), ["customer_id", "amount"]).collect()
    twice = merge_snapshot(spark, history, rows.filter("customer_id = '2'"), dt.date(2026, 4, 29), ["customer_id", "amount"]).collect()
    expect = {("1", dt.date(2026, 4, 28)), ("2", dt.date(2026, 4, 28)), ("2", dt.date(2026, 4, 29))}
    assert {(r["customer_id"], r["snapshot_date"]) for r in once} == expect
    assert sorted(map(tuple, twice), key=repr) == sorted(map(tuple, once), key=repr)
