"""The archive of closes: every close is reported as if it stood alone, replaced as a whole and
never seen half written.  All rows here are invented."""

from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from golden import frame, statements

from limitledger.operators.limits import customer_limit_summary
from limitledger.operators.movements import limit_change_log, loan_book_movement, overdue_roll_rates
from limitledger.operators.report import limit_exposure_report
from limitledger.plans import archive, jobs, slices
from limitledger.plans.oracles import oracle_queries
from limitledger.session import run_folder
from limitledger.sources.extracts import ARCHIVES, EXTRACTS, read_archive_tables


def _sql_at_close(name, data_dir, close):
    """A query's reference SQL over the archive rows of one close, taken as the extracts."""
    con = duckdb.connect()
    for table, kept in ARCHIVES.items():
        missing = [c for c in EXTRACTS[kept.extract].columns if c not in kept.columns]
        nulls = "".join(f", CAST(NULL AS VARCHAR) AS {c}" for c in missing)
        con.execute(f"CREATE VIEW {kept.extract} AS SELECT *{nulls} FROM read_parquet('{data_dir}/{table}.parquet') WHERE close_date = '{close}'")
    return con.sql(oracle_queries()[name]).fetchall()


CLOSES = ("20260131", "20260228", "20260331")


def _bag(rows):
    return Counter(tuple(r) for r in rows.collect())


def test_backfill_resumes_and_replaces_only_named_closes(spark, odd_dir, monkeypatch):
    tables, root = read_archive_tables(spark, odd_dir), run_folder(spark, "backfill-test")
    whole = _bag(archive.exposure_backfill(spark, tables, run_folder(spark, "backfill-test")))
    real, done = archive.write_slices, []

    def stopping(spark, root, rows, closes):
        if done:
            # What a run leaves that stops between writing its rows and committing them.
            for name, part in rows.items():
                part.write.partitionBy("close_date").parquet(f"{root}/{name}/slice_run=run-stopped")
            raise KeyboardInterrupt
        done.append(closes)
        real(spark, root, rows, closes)

    monkeypatch.setattr(archive, "write_slices", stopping)
    with pytest.raises(KeyboardInterrupt):
        archive.exposure_backfill(spark, tables, root, closes_per_commit=1)
    monkeypatch.setattr(archive, "write_slices", real)
    seen = slices.read_slices(spark, root, archive.HISTORY_TABLE, archive.report_by_close(tables).schema)
    assert {r["close_date"] for r in seen.collect()} == {CLOSES[0]}
    assert _bag(archive.exposure_backfill(spark, tables, root)) == whole
    assert slices.committed(spark, root).count() == 3

    doubled = {**tables, "loan_archive": tables["loan_archive"].where("close_date != '20260228'")}
    redone = archive.exposure_backfill(spark, doubled, root, closes=["20260228"]).collect()
    assert Counter(tuple(r) for r in redone if r["close_date"] != "20260228") == Counter(r for r in whole.elements() if r[0] != "20260228")
    assert {r["customer_id"] for r in redone if r["close_date"] == "20260228"} == {r[1] for r in whole if r[0] == "20260228"}
    assert Counter(tuple(r) for r in redone) != whole


def test_a_close_without_limits_gives_no_rows(spark, odd_dir):
    tables, root = read_archive_tables(spark, odd_dir), run_folder(spark, "backfill-test")
    tables["limit_archive"] = tables["limit_archive"].where("close_date = '20260131'")
    assert {r["close_date"] for r in archive.exposure_backfill(spark, tables, root).collect()} == {"20260131"}
    assert archive.exposure_backfill(spark, tables, root, closes=["20260228"]).where("close_date = '20260228'").isEmpty()


def test_archiving_a_close_is_repeatable_and_can_be_reported_later(spark):
    s, root = statements(spark), run_folder(spark, "archive-test")
    for name in ("guarantee_extract", "lc_extract", "overdue_extract"):
        s[name] = s[name].selectExpr("*", *[f"CAST(NULL AS string) AS {c}" for c in ("md_id", "lc_number", "overdue_days")])
    archive.archive_close(spark, root, s, "20260331")
    archive.archive_close(spark, root, s, "20260429")
    first = _bag(archive.archive_inventory(archive.read_archive(spark, root)))
    archive.archive_close(spark, root, s, "20260429")
    assert _bag(archive.archive_inventory(archive.read_archive(spark, root))) == first
    assert {r[1] for r in first} == {"20260331", "20260429"} and len(first) == 14
    extracts = [s[kept.extract] for kept in ARCHIVES.values()]
    report = _bag(limit_exposure_report(customer_limit_summary(extracts[0]), *extracts[1:]))
    history = archive.exposure_backfill(spark, archive.read_archive(spark, root), run_folder(spark, "archive-test"))
    assert _bag(history.where("close_date = '20260429'").drop("close_date")) == report


def test_inventory_counts_cells_as_delivered(spark, odd_dir):
    found = {(r["table_name"], r["close_date"]): tuple(r)[2:] for r in jobs.archive_current_close(spark, odd_dir).collect()}
    amount = "CASE WHEN regexp_matches({0}, '^ *[+-]?[0-9]+(\\.[0-9]+)? *$') THEN TRY_CAST(trim({0}) AS DECIMAL(24,4)) END"
    expected = {}
    for table, kept in ARCHIVES.items():
        extract = EXTRACTS[kept.extract]
        for name, close in ((table, "close_date"), (kept.extract, "'20260429'")):
            query = f"SELECT {close}, count(*), count(DISTINCT {extract.contract}), coalesce(sum({amount.format(extract.amount)}), 0) FROM read_parquet('{odd_dir}/{name}.parquet') GROUP BY 1"
            expected |= {(table, r[0]): r[1:] for r in duckdb.sql(query).fetchall()}
    assert found == expected and len(found) == 28


LOANS = """CLOSE_DATE$TXN_DATE$CUSTOMER$CO_CODE$LIMIT_REFFERENCE$LD_ID$AMOUNT_LCY
20260131$01/31/2026$1$B1$1000.01$LD1$100
20260131$01/31/2026$1$B1$1000.01$LD1$100
20260131$01/31/2026$1$B1$1000.01$LD2$50
20260131$01/31/2026$0$B1$1000.01$LD3$7
20260131$01/31/2026$1$NA$9999.01$LD4$null
20260228$02/28/2026$1$B1$1000.01$LD1$130
20260228$02/28/2026$1$B2$1000.01$LD2$50
20260228$02/28/2026$0$B1$1000.01$LD3$3
20260228$02/28/2026$1$NA$9999.01$LD4$5
20260228$02/28/2026$1$B1$1000.01$LD5$20"""


def test_loan_book_movement_explains_every_change(spark):
    got = {(r["branch"], r["class"]): [int(v) for v in tuple(r)[3:]] for r in loan_book_movement(frame(spark, LOANS)).collect()}
    assert got == {
        ("B1", "revolving"): [157, 20, 30, 4, 50, 153],
        ("B2", "revolving"): [0, 50, 0, 0, 0, 50],
        (None, "other"): [0, 0, 5, 0, 0, 5],
    }


OVERDUE = """CLOSE_DATE$LD_ID$OVERDUE_DAYS$AMOUNT_LCY
20260131$PD1$0$10
20260131$PD1$20$null
20260131$PD2$30$5
20260131$PD3$x$1
20260228$PD1$31$10
20260228$PD3$99999999999999999999$1
20260228$PD4$10$1"""


def test_roll_rates_follow_contracts_to_the_next_close(spark):
    got = sorted(tuple(r) for r in overdue_roll_rates(frame(spark, OVERDUE)).collect())
    assert got == [
        ("20260131", "1-30", "31-90", 1, Decimal(10), 0.5),
        ("20260131", "1-30", "left", 1, Decimal(5), 0.5),
        ("20260131", "unknown", "over_360", 1, Decimal(1), 1.0),
    ]


LIMITS = """CLOSE_DATE$TXN_DATE$LIMIT_ID$LIABILITY_NUMBER$INTERNAL_AMOUNT$AVAIL_AMT$EXPIRY_DATE$REDUCING_LIMIT$DATE_TIME
20260131$01/31/2026$1000000001.0001000.01$1$100$1$20260210$N$20260101
20260131$01/31/2026$1000000001.0001100.01$1$100$1$20270210$N$20260101
20260131$01/31/2026$1000000001.0000100.01$1$70$1$20270210$N$20260101
20260228$02/28/2026$1000000001.0001000.01$1$100$1$20260210$N$20260101
20260228$02/28/2026$1000000001.0001100.02$1$90$1$20270210$N$20260101
20260228$02/28/2026$1000000001.0000100.01$1$70$1$20270210$N$20260101
20260228$02/28/2026$1000000001.0100000.01$1$500$1$20270210$N$20260101"""


def test_limit_changes_are_named_by_their_cause(spark):
    got = {r["family"]: r["change"] for r in limit_change_log(frame(spark, LIMITS)).collect()}
    assert got == {"1000": "expired", "1100": "cut", "0100": "ended", "010": "new"}
