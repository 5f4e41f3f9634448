"""Delivery checks and reference tables: how raw statement text is read, which rows fail
validation, which rows repeat or arrive late, and a per-column profile of every extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from limitledger.functions import (
    classify_product,
    coerce_amount,
    convert_currency,
    extract_product_code,
    is_missing_key,
    normalize_customer_key,
    parse_statement_date,
    statement_ymd,
    sum_or_zero,
    to_money,
)
from limitledger.operators.balances import DISTINCT_LOAN_COLUMNS, GUARANTEE, LC, LOAN
from limitledger.rules import DEFAULT_RULES, Rules
from limitledger.sources.extracts import DATED_EXTRACTS, EXTRACTS


def _stack(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def statement_dates(extracts: dict[str, DataFrame]) -> DataFrame:
    """Every distinct raw statement date text of the dated extracts, parsed."""
    raw = _stack(
        [extracts[name].select(F.col(EXTRACTS[name].date).alias("raw_date")) for name in DATED_EXTRACTS]
    ).filter(F.col("raw_date").isNotNull()).distinct()
    return raw.select(
        "raw_date",
        parse_statement_date(F.col("raw_date")).alias("statement_date"),
        statement_ymd(F.col("raw_date")).alias("statement_ymd"),
    )


_AMOUNT_COLUMNS = {
    "limit_extract": ("internal_amount", "avail_amt"),
    "loan_extract": ("amount_lcy",),
    "overdue_extract": ("amount_lcy",),
    "overdraft_extract": ("working_balance",),
    "card_extract": ("current_bal",),
    "guarantee_extract": ("giatri_con_lai_quydoi",),
    "lc_extract": ("os_lc_amount",),
}


def amount_readings(extracts: dict[str, DataFrame]) -> DataFrame:
    """Every distinct raw money text of the amount columns with the decimal it reads as."""
    raw = _stack(
        [extracts[t].select(F.col(c).alias("raw_amount")) for t, cols in _AMOUNT_COLUMNS.items() for c in cols]
    ).filter(F.col("raw_amount").isNotNull()).distinct()
    return raw.select("raw_amount", coerce_amount(F.col("raw_amount")).alias("amount"))


def customer_keys(extracts: dict[str, DataFrame]) -> DataFrame:
    """Every distinct raw customer key of the seven extracts with its normalised form."""
    raw = _stack(
        [extracts[name].select(F.col(e.key).alias("raw_key")) for name, e in EXTRACTS.items()]
    ).filter(F.col("raw_key").isNotNull()).distinct()
    return raw.select("raw_key", normalize_customer_key(F.col("raw_key")).alias("customer_id"))


def _references(loans, overdue, guarantees, lcs) -> list[DataFrame]:
    return [
        loans.select(F.col("limit_refference").alias("reference")),
        overdue.select(F.col("limit_refference").alias("reference")),
        guarantees.select(F.col("limit_reference").alias("reference")),
        lcs.select(F.col("credit_line").alias("reference")),
    ]


def product_codes(loans, overdue, guarantees, lcs) -> DataFrame:
    """Every distinct non-null limit reference of the balance rows with its product code."""
    raw = _stack(_references(loans, overdue, guarantees, lcs)).filter(F.col("reference").isNotNull()).distinct()
    return raw.select("reference", extract_product_code(F.col("reference")).alias("product_code"))


def product_classes(loans, guarantees, lcs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per source and distinct reference (null included), the product code and class."""
    frames = []
    for source, df, column in ((LOAN, loans, "limit_refference"), (GUARANTEE, guarantees, "limit_reference"), (LC, lcs, "credit_line")):
        refs = df.select(F.col(column).alias("reference")).distinct()
        frames.append(
            refs.select(
                F.lit(source).alias("source"),
                "reference",
                extract_product_code(F.col("reference")).alias("product_code"),
                classify_product(F.col("reference"), source, rules).alias("class"),
            )
        )
    return _stack(frames)


def lc_conversions(lcs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every letter of credit with its outstanding amount converted to dong."""
    return lcs.select(
        "lc_number",
        "contract_ccy",
        "os_lc_amount",
        convert_currency(coerce_amount(F.col("os_lc_amount")), F.col("contract_ccy"), rules).alias("amount_vnd"),
    )


def _failure_reason(extract_name: str) -> F.Column:
    e = EXTRACTS[extract_name]
    bad_key = is_missing_key(F.col(e.key))
    bad_amount = coerce_amount(F.col(e.amount)).isNull()
    reason = F
    if e.date is not None:
        reason = reason.when(parse_statement_date(F.col(e.date)).isNull(), F.lit("date"))
    reason = reason.when(bad_key, F.lit("customer")).when(bad_amount, F.lit("amount"))
    return reason


def statement_quarantine(extracts: dict[str, DataFrame]) -> DataFrame:
    """Rows of the seven extracts failing validation, with the first failing check
    ('date', 'customer' or 'amount'); repeats kept."""
    frames = []
    for name, e in EXTRACTS.items():
        df = extracts[name]
        frames.append(
            df.select(
                F.lit(name).alias("table_name"),
                F.col(e.contract).alias("row_id"),
                (F.col(e.date) if e.date else F.lit(None).cast("string")).alias("raw_date"),
                F.col(e.key).alias("raw_key"),
                F.col(e.amount).alias("raw_amount"),
                _failure_reason(name).alias("reason"),
            ).filter(F.col("reason").isNotNull())
        )
    return _stack(frames)


def late_row_report(extracts: dict[str, DataFrame]) -> DataFrame:
    """Per dated extract and earlier statement date: rows, contracts, and how many of those
    contracts also appear under the extract's latest date."""
    rows = _stack(
        [
            extracts[name].select(
                F.lit(name).alias("table_name"),
                parse_statement_date(F.col(EXTRACTS[name].date)).alias("statement_date"),
                F.col(EXTRACTS[name].contract).alias("contract"),
            )
            for name in DATED_EXTRACTS
        ]
    ).filter(F.col("statement_date").isNotNull())
    per_date = rows.groupBy("table_name", "contract", "statement_date").agg(F.count(F.lit(1)).alias("rows"))
    # At most one row per dated extract, so it is broadcast.
    latest = per_date.groupBy("table_name").agg(F.max("statement_date").alias("latest_date"))
    dated = per_date.join(F.broadcast(latest), "table_name")
    # One row per statement date of a contract: the window's groups are bounded by the calendar.
    contract = Window.partitionBy("table_name", "contract")
    marked = dated.withColumn(
        "in_latest", F.max((F.col("statement_date") == F.col("latest_date")).cast("int")).over(contract)
    )
    earlier = marked.filter(F.col("statement_date") < F.col("latest_date"))
    return earlier.groupBy("table_name", "statement_date").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("contracts"),
        F.sum("in_latest").cast("long").alias("resent"),
    )


def drop_placeholder_customers(loans, overdrafts, overdue, cards, lcs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows and amounts the report drops because the customer key is a placeholder or missing."""
    specs = [
        ("loan", loans, "customer", "amount_lcy", rules.funded_placeholder, "zero"),
        ("overdraft", overdrafts, "customer", "working_balance", rules.funded_placeholder, "zero"),
        ("overdue", overdue, "customer", "amount_lcy", rules.funded_placeholder, "zero"),
        ("card", cards, "cif", "current_bal", rules.funded_placeholder, "zero"),
        ("lc", lcs, "cif_id", "os_lc_amount", rules.lc_placeholder, "null_text"),
    ]
    frames = []
    for source, df, key, amount, token, kind in specs:
        customer = normalize_customer_key(F.col(key))
        frames.append(
            df.select(
                F.lit(source).alias("source"),
                F.when(customer.isNull(), F.lit("missing")).when(customer == token, F.lit(kind)).alias("kind"),
                coerce_amount(F.col(amount)).alias("amount"),
            ).filter(F.col("kind").isNotNull())
        )
    return _stack(frames).groupBy("source", "kind").agg(
        F.count(F.lit(1)).alias("rows"), to_money(sum_or_zero(F.col("amount"))).alias("amount")
    )


def duplicate_loan_audit(loans: DataFrame) -> DataFrame:
    """Loan rows delivered more than once on the same statement date, with the copy count."""
    keyed = loans.select(
        "txn_date",
        normalize_customer_key(F.col("customer")).alias("customer_id"),
        "co_code",
        "limit_refference",
        "ld_id",
        coerce_amount(F.col("amount_lcy")).alias("amount"),
    )
    return keyed.groupBy(*DISTINCT_LOAN_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")


def customer_key_reconciliation(extracts: dict[str, DataFrame], summary: DataFrame) -> DataFrame:
    """Raw keys that normalisation changes or that are placeholders, and whether the
    normalised key has a limit summary row."""
    keys = _stack(
        [extracts[name].select(F.lit(name).alias("table_name"), F.col(e.key).alias("raw_key")) for name, e in EXTRACTS.items()]
    ).filter(F.col("raw_key").isNotNull())
    customer = normalize_customer_key(F.col("raw_key"))
    flagged = keys.filter((customer != F.col("raw_key")) | customer.isin("0", "null"))
    counted = flagged.groupBy("table_name", "raw_key").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "customer_id", normalize_customer_key(F.col("raw_key"))
    )
    holders = summary.select(F.col("customer_id").alias("summary_customer"), F.lit(True).alias("in_summary"))
    joined = counted.join(holders, counted["customer_id"] == holders["summary_customer"], "left")
    return joined.select(
        "table_name", "raw_key", "customer_id", "rows", F.coalesce(F.col("in_summary"), F.lit(False)).alias("in_summary")
    )


def statement_profile(extracts: dict[str, DataFrame]) -> DataFrame:
    """Per extract and column: rows, missing, blank and literal 'null' cells, distinct values."""
    frames = []
    for name, df in extracts.items():
        columns = [c for c in df.columns]
        long = df.select([F.col(c).cast("string").alias(c) for c in columns]).unpivot(
            [], columns, "column_name", "value"
        )
        frames.append(long.select(F.lit(name).alias("table_name"), "column_name", "value"))
    value = F.col("value")
    return _stack(frames).groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(value.isNull()).alias("missing"),
        F.count_if(value == "").alias("blank"),
        F.count_if(value == "null").alias("null_text"),
        F.count_distinct(value).alias("distinct_values"),
    )
