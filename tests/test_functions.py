"""Column expressions on hand-made odd values."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from limitledger.functions import (
    classify_product,
    coerce_amount,
    convert_currency,
    extract_product_code,
    is_missing_key,
    normalize_customer_key,
    parse_statement_date,
    parse_ymd_date,
    statement_ymd,
)
from limitledger.functions.limit_id import child_code, parent_code, serial
from limitledger.sources.delimited import normalize_column_names


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_statement_dates(spark):
    got = _one(spark, ["04/29/2026", "4/9/2026 12:00:00 AM", "  4/29/2026", "29/04/2026", "n/a", "", None, "02/30/2026"], parse_statement_date)
    assert got == [dt.date(2026, 4, 29), dt.date(2026, 4, 9), dt.date(2026, 4, 29), None, None, None, None, None]
    assert _one(spark, ["4/29/2026"], statement_ymd) == ["20260429"]


def test_ymd_dates(spark):
    got = _one(spark, ["20260429", "20260230", "2026042", "null", None], parse_ymd_date)
    assert got == [dt.date(2026, 4, 29), None, None, None, None]


def test_amounts(spark):
    values = ["1500000", "-2500.75", " 12 ", "+5", "1,500,000", "null", "", "1e5", "12.34567", "1" * 25, None, ".5", "5."]
    got = _one(spark, values, coerce_amount)
    assert got == [
        Decimal("1500000.0000"), Decimal("-2500.7500"), Decimal("12.0000"), Decimal("5.0000"),
        None, None, None, None, Decimal("12.3457"), None, None, None, None,
    ]


def test_customer_keys(spark):
    got = _one(spark, ["001001000007", "00", "0", "1000000001", "null", " 12", "A01", None], normalize_customer_key)
    assert got == ["1001000007", "0", "0", "1000000001", "null", " 12", "A01", None]


def test_missing_keys_are_those_that_normalise_to_a_placeholder(spark):
    keys = ["0", "000", "0010", "1000", "null", "", " ", "0 ", "0\n", "A0", None]
    normalised = _one(spark, keys, normalize_customer_key)
    assert _one(spark, keys, is_missing_key) == [key in ("0", "null", None) for key in normalised]


def test_year_zero_is_no_date(spark):
    assert _one(spark, ["04/29/0000", "04/29/00001", "04/29/0001"], parse_statement_date) == [None, None, dt.date(1, 4, 29)]


def test_product_codes_and_classes(spark):
    refs = ["1000.01", "102000.01", " 1000.01", "0002000.01", "9900.01", "1000.1", None]
    assert _one(spark, refs, extract_product_code) == ["1000", "2000", None, None, "9900", None, None]
    assert _one(spark, refs, lambda c: classify_product(c, "loan")) == [
        "revolving", "non_revolving", "other", "other", "other", "other", "other"
    ]
    assert _one(spark, refs, lambda c: classify_product(c, "lc")) == [
        "revolving", "non_revolving", "revolving", "revolving", "revolving", "revolving", "revolving"
    ]


def test_currency_conversion(spark):
    df = spark.createDataFrame(
        [(Decimal("2"), "USD"), (Decimal("1"), "EUR"), (Decimal("7"), "JPY"), (Decimal("3"), "usd"), (None, "USD"), (Decimal("4"), None)],
        "a decimal(24,4), c string",
    )
    got = [r[0] for r in df.select(convert_currency(F.col("a"), F.col("c"))).collect()]
    assert got == [Decimal("52000.0000"), Decimal("31000.0000"), Decimal("7.0000"), Decimal("3.0000"), None, Decimal("4.0000")]


def test_limit_id_positions(spark):
    ids = ["1000000001.0101000.02", "100000001.0100000.01", "1000000001.010000001", "short"]
    assert _one(spark, ids, parent_code) == ["010", "10", "01", ""]
    assert _one(spark, ids, child_code) == ["1000", "000", "000", ""]
    assert _one(spark, ids, serial) == ["02", "1", "1", ""]


def test_header_names():
    names = ["TXN_DATE", "Customer", "CO.CODE", "VN Full Name", "Limit Refference", "LD_ID", "Amount  LCY", "Value Date", "Maturity-Date"]
    assert normalize_column_names(names) == [
        "txn_date", "customer", "co_code", "vn_full_name", "limit_refference", "ld_id", "amount_lcy", "value_date", "maturity_date"
    ]
    assert normalize_column_names(["Số tài khoản", "đơn vị", "a", "A", "a_2"]) == ["so_tai_khoan", "don_vi", "a", "a_2", "a_2_2"]
    once = normalize_column_names(["x", "X", "x_2"])
    assert normalize_column_names(once) == once


def test_text_ending_in_a_line_break_is_not_a_number_or_key(spark):
    row = spark.createDataFrame([("100\n", "0012\n")], "amount string, customer string")
    found = row.select(coerce_amount(F.col("amount")), normalize_customer_key(F.col("customer"))).first()
    assert tuple(found) == (None, "0012\n")
