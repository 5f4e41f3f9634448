"""One case per semantic rule of the summary and report, on small invented statements."""

from decimal import Decimal

import pytest
from golden import frame

from pyspark.sql import functions as F

from limitledger.functions import extract_product_code
from limitledger.operators.report import join_balances_to_limits
from limitledger.rules import DEFAULT_RULES, Rules
from limitledger.operators.balances import guarantee_balances, loan_balances
from limitledger.operators.limits import customer_limit_summary, latest_limit_version
from limitledger.operators.report import limit_exposure_report

LIMIT_HEADER = "TXN_DATE$LIMIT_ID$LIABILITY_NUMBER$INTERNAL_AMOUNT$AVAIL_AMT$EXPIRY_DATE$REDUCING_LIMIT$DATE_TIME"
LOAN_HEADER = "TXN_DATE$CUSTOMER$CO_CODE$LIMIT_REFFERENCE$LD_ID$AMOUNT_LCY"


def _limits(spark, *lines):
    return frame(spark, "\n".join([LIMIT_HEADER, *lines]))


def _empty(spark, header):
    return frame(spark, header)


def _report(spark, limits, loans=None, guarantees=None, rules=DEFAULT_RULES):
    loans = loans if loans is not None else _empty(spark, LOAN_HEADER)
    overdrafts = _empty(spark, "MOV_DATE$CUSTOMER$CO_CODE$SO_TAIKHOAN$WORKING_BALANCE")
    overdue = _empty(spark, LOAN_HEADER)
    cards = _empty(spark, "TXN_DATE$CIF$BRANCH_CODE_T24$VISA_CONTRACT$CURRENT_BAL")
    guarantees = guarantees if guarantees is not None else _empty(spark, "TXN_DATE$CUSTOMER$GIATRI_CON_LAI_QUYDOI$CURRENCY$LIMIT_REFERENCE")
    lcs = _empty(spark, "CIF_ID$OS_LC_AMOUNT$CONTRACT_CCY$CREDIT_LINE")
    return limit_exposure_report(customer_limit_summary(limits), loans, overdrafts, overdue, cards, guarantees, lcs, rules)


def _by_customer(df):
    return {r["customer_id"]: r.asDict() for r in df.collect()}


def test_card_of_a_parent_holder_is_dropped_whatever_the_row_order(spark):
    rows = [
        "04/29/2026$1000000011.0100000.01$1000000011$100$10$20271231$N$20260101",
        "04/29/2026$1000000012.0100000.01$1000000012$200$20$20271231$N$20260101",
        "04/29/2026$1000000012.0000100.01$1000000012$50$5$20271231$N$20260101",
    ]
    for order in (rows, rows[::-1], [rows[1], rows[2], rows[0]]):
        got = _by_customer(customer_limit_summary(_limits(spark, *order)))
        assert got["1000000012"]["revolving_limit"] == Decimal("200")


def test_reference_text_is_used_as_given(spark):
    loans = frame(spark, "\n".join([LOAN_HEADER, "04/29/2026$1$B$0001000.01$LD1$10", "04/29/2026$1$B$1000.10$LD2$20"]))
    got = {(r["class"]): r["balance"] for r in loan_balances(loans).collect()}
    assert got == {"other": Decimal("10"), "revolving": Decimal("20")}


def test_null_customer_meets_only_the_null_guarantee(spark):
    limits = _limits(spark, "04/29/2026$1000000021.0001000.01$NA$500$100$20271231$N$20260101")
    loans = frame(spark, "\n".join([LOAN_HEADER, "04/29/2026$NA$B$1000.01$LD1$10"]))
    guarantees = frame(spark, "TXN_DATE$CUSTOMER$GIATRI_CON_LAI_QUYDOI$CURRENCY$LIMIT_REFERENCE\n04/29/2026$NA$90$VND$1000.01")
    row = _by_customer(_report(spark, limits, loans, guarantees))[None]
    assert row["funded_revolving"] is None
    assert row["guarantee_revolving"] == Decimal("90")


def test_keys_with_leading_zeros_meet(spark):
    limits = _limits(spark, "04/29/2026$1000000042.0001000.01$0042$500$100$20271231$N$20260101")
    loans = frame(spark, "\n".join([LOAN_HEADER, "04/29/2026$42$B$1000.01$LD1$10"]))
    row = _by_customer(_report(spark, limits, loans))["42"]
    assert row["funded_revolving"] == Decimal("10")


def test_missing_class_is_a_null_column(spark):
    limits = _limits(spark, "04/29/2026$1000000031.0001000.01$1000000031$500$100$20271231$N$20260101")
    guarantees = frame(spark, "TXN_DATE$CUSTOMER$GIATRI_CON_LAI_QUYDOI$CURRENCY$LIMIT_REFERENCE\n04/29/2026$1000000031$90$VND$1000.01")
    report = _report(spark, limits, guarantees=guarantees)
    assert "guarantee_non_revolving" in report.columns
    assert _by_customer(report)["1000000031"]["guarantee_non_revolving"] is None
    assert {r["class"] for r in guarantee_balances(guarantees).collect()} == {"revolving"}


def test_equal_serials_prefer_the_greater_amount(spark):
    limits = _limits(
        spark,
        "04/29/2026$1000000041.0001000.01$1000000041$10$1$20271231$N$20260101",
        "04/29/2026$1000000041.0001000.01$1000000041$20$2$20271231$N$20260101",
    )
    (row,) = latest_limit_version(limits).collect()
    assert row["amount"] == Decimal("20")


def test_one_loan_on_two_dates_counts_twice(spark):
    loans = frame(spark, "\n".join([LOAN_HEADER, "04/29/2026$5$B$1000.01$LD1$100", "04/28/2026$5$B$1000.01$LD1$100"]))
    (row,) = loan_balances(loans).collect()
    assert row["balance"] == Decimal("200")


def test_blank_flag_counts_as_neither_class(spark):
    limits = _limits(
        spark,
        "04/29/2026$1000000051.0001000.01$1000000051$300$0$20271231$N$20260101",
        "04/29/2026$1000000051.0002000.01$1000000051$400$0$20271231$$20260101",
    )
    row = _by_customer(customer_limit_summary(limits))["1000000051"]
    assert row["revolving_limit"] == Decimal("300")
    assert row["non_revolving_limit"] == Decimal("0")


def test_expired_newer_serial_does_not_hide_a_live_older_one(spark):
    limits = _limits(
        spark,
        "04/29/2026$1000000061.0001000.01$1000000061$300$0$20271231$N$20260101",
        "04/29/2026$1000000061.0001000.02$1000000061$900$0$20260428$N$20260101",
    )
    (row,) = latest_limit_version(limits).collect()
    assert row["serial"] == "01"


def test_revolving_parents_can_be_added_up_beside_a_non_revolving_one(spark):
    limits = _limits(
        spark,
        "04/29/2026$1000000071.1000000.01$1000000071$300$30$20271231$N$20260101",
        "04/29/2026$1000000071.2000000.01$1000000071$400$40$20271231$Y$20260101",
    )
    strict = _by_customer(customer_limit_summary(limits))["1000000071"]
    added = _by_customer(customer_limit_summary(limits, Rules(parent_availability="additive")))["1000000071"]
    assert (strict["revolving_available"], added["revolving_available"]) == (Decimal("0"), Decimal("30"))


def test_numeric_references_lose_zeros_that_do_not_count(spark):
    refs = spark.createDataFrame([("0001000.01",), ("1000.10",), ("1000.01",)], "ref string")
    codes = refs.select("ref", extract_product_code(F.col("ref"), "numeric")).collect()
    assert dict(map(tuple, codes)) == {"0001000.01": "1000", "1000.10": None, "1000.01": "1000"}


def test_balances_can_carry_further_limit_columns(spark):
    limits = _limits(spark, "04/29/2026$1000000031.0001000.01$1000000031$500$100$20271231$N$20260101")
    summary = customer_limit_summary(limits).withColumn("officer", F.lit("VN01"))
    balances = spark.createDataFrame([("1000000031", "lc", "revolving", Decimal(7))], "customer_id string, source string, class string, amount decimal(24,4)")
    (row,) = join_balances_to_limits(summary, balances).collect()
    assert (row["officer"], row["lc_revolving"]) == ("VN01", Decimal(7))


def test_a_customer_held_twice_keeps_both_rows_with_full_balances(spark):
    table = spark.createDataFrame(
        [("7", Decimal(10), ["A", "B"]), ("7", Decimal(20), None), (None, Decimal(30), ["C"]), ("8", Decimal(40), [])],
        "customer_id string, total_limit decimal(24,4), officers array<string>",
    ).selectExpr("*", *[f"CAST(1 AS decimal(24,4)) AS {c}" for c in ("revolving_limit", "non_revolving_limit", "total_available")])
    balances = spark.createDataFrame(
        [("7", "lc", "revolving", Decimal(5)), ("7", "loan", "revolving", Decimal(2)), (None, "guarantee", "revolving", Decimal(3)), ("9", "lc", "revolving", Decimal(1))],
        "customer_id string, source string, class string, amount decimal(24,4)",
    )
    joined = join_balances_to_limits(table, balances)
    assert joined.columns[:5] == ["customer_id", "revolving_limit", "non_revolving_limit", "total_limit", "officers"]
    assert "total_available" not in joined.columns
    got = [(r["customer_id"], r["total_limit"], r["officers"], r["funded_revolving"], r["guarantee_revolving"], r["lc_revolving"]) for r in joined.collect()]
    assert sorted(got, key=lambda r: r[1]) == [
        ("7", 10, ["A", "B"], 2, None, 5), ("7", 20, None, 2, None, 5), (None, 30, ["C"], None, 3, None), ("8", 40, [], None, None, None),
    ]


def test_a_limit_table_may_not_bring_a_balance_column(spark):
    table = spark.createDataFrame([("7", 1)], "customer_id string, lc_revolving int")
    balances = spark.createDataFrame([], "customer_id string, source string, class string, amount decimal(24,4)")
    with pytest.raises(ValueError, match="lc_revolving"):
        join_balances_to_limits(table, balances)


def test_unreadable_amounts_can_be_skipped_in_every_balance(spark):
    rules = Rules(null_amounts="skip")
    lines = ["04/29/2026$5$B$1000.01$LD1$100", "04/29/2026$5$B$1000.01$LD2$null", "04/29/2026$6$B$1000.01$LD3$null"]
    loans = frame(spark, "\n".join([LOAN_HEADER, *lines]))
    assert {r["customer_id"]: r["balance"] for r in loan_balances(loans).collect()} == {"5": None, "6": None}
    assert {r["customer_id"]: r["balance"] for r in loan_balances(loans, rules).collect()} == {"5": Decimal(100), "6": None}
    limits = _limits(spark, "04/29/2026$1000000005.0001000.01$5$500$100$20271231$N$20260101")
    assert _by_customer(_report(spark, limits, loans))["5"]["funded_revolving"] is None
    assert _by_customer(_report(spark, limits, loans, rules=rules))["5"]["funded_revolving"] == Decimal(100)


def test_only_references_that_are_numbers_are_rewritten(spark):
    refs = ["0001000.01", "1000.10", " 1000.01 ", "1000.", "000.500", "AB1000.00", "0A00.00", "1000000", None]
    rows = spark.createDataFrame([(r,) for r in refs], "ref string").select("ref", extract_product_code(F.col("ref"), "numeric").alias("code"))
    assert [r["code"] for r in rows.collect()] == ["1000", None, "1000", None, None, "1000", "0A00", "1000", None]


def test_an_unknown_rule_choice_is_refused():
    with pytest.raises(ValueError, match="null_amounts"):
        Rules(null_amounts="drop")
