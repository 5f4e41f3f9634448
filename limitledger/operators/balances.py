"""Balance statement operators: per-source rows, de-duplication, strict per-class sums.

Each balance source becomes rows of one common shape (``balance_rows``): source tag,
normalised customer, class, amount, plus the statement date and branch where the source has
them.  Per-source sums are strict (one null amount voids that source's total for the
customer and class), and sources are then added skipping nulls.  Both steps run inside a
single aggregation keyed by customer (and class or date where asked) with one conditional
strict sum per source, so the plan shuffles each balance row once and pre-aggregates on the
map side; a customer holding a large share of the rows does not overload one task.

``by`` names further columns that part the rows, such as the close of an archive: they are
carried along, and nothing is de-duplicated or added up across them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limitledger.functions import (
    add_skip_nulls,
    classify_product,
    coerce_amount,
    convert_currency,
    normalize_customer_key,
    parse_statement_date,
    strict_sum,
    to_money,
)
from limitledger.rules import DEFAULT_RULES, NON_REVOLVING, OTHER, REVOLVING, Rules

LOAN, OVERDRAFT, OVERDUE, CARD, GUARANTEE, LC = "loan", "overdraft", "overdue", "card", "guarantee", "lc"
FUNDED_SOURCES = (LOAN, OVERDRAFT, OVERDUE, CARD)

DISTINCT_LOAN_COLUMNS = ("txn_date", "customer_id", "co_code", "limit_refference", "ld_id", "amount")


def typed_loans(loans: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Loan rows projected to the six identifying columns.

    The amount is typed, so '100' and '100.00' are the same; the same contract under another
    statement date stays separate.
    """
    return loans.select(
        *by,
        "txn_date",
        normalize_customer_key(F.col("customer")).alias("customer_id"),
        "co_code",
        "limit_refference",
        "ld_id",
        coerce_amount(F.col("amount_lcy")).alias("amount"),
    )


def distinct_loans(loans: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Loan rows projected to the six identifying columns, each distinct row once."""
    return typed_loans(loans, by).distinct()


def _deal_out(rows: DataFrame, column: str) -> DataFrame:
    """The rows by ``column`` in as many partitions as the session sets for shuffles.

    The number is given, as partitions merged by their compressed size hold too many rows."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), column)


def deal_out_loans(loans: DataFrame) -> DataFrame:
    """The same loan rows dealt out by contract, so that ``distinct_loans`` works on small parts.

    Repeats are few: sought where the files are read, they only fill the memory of those tasks.
    All rows of a contract meet in one partition instead, so no further shuffle is needed."""
    return _deal_out(loans, "ld_id")


def debit_balances(overdrafts: DataFrame, cards: DataFrame) -> DataFrame:
    """Overdraft and card balances turned into positive debts, account by account."""
    return _overdraft_debts(overdrafts).select("source", "account", "customer_id", "debt").unionByName(
        _card_debts(cards).select("source", "account", "customer_id", "debt")
    )


def _overdraft_debts(overdrafts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return overdrafts.select(
        *by,
        F.lit(OVERDRAFT).alias("source"),
        F.col("so_taikhoan").alias("account"),
        normalize_customer_key(F.col("customer")).alias("customer_id"),
        (-coerce_amount(F.col("working_balance"))).alias("debt"),
        F.col("mov_date").alias("txn_date"),
        F.col("co_code").alias("branch"),
    ).filter(F.col("debt") > 0)


def _card_debts(cards: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return cards.select(
        *by,
        F.lit(CARD).alias("source"),
        F.col("visa_contract").alias("account"),
        normalize_customer_key(F.col("cif")).alias("customer_id"),
        (-coerce_amount(F.col("current_bal"))).alias("debt"),
        "txn_date",
        F.col("branch_code_t24").alias("branch"),
    ).filter(F.col("debt") > 0)


def loan_rows(loans: DataFrame, rules: Rules = DEFAULT_RULES, by: tuple[str, ...] = ()) -> DataFrame:
    """De-duplicated loans with their class ('revolving', 'non_revolving' or 'other')."""
    return distinct_loans(loans, by).select(
        *by,
        F.lit(LOAN).alias("source"),
        "customer_id",
        classify_product(F.col("limit_refference"), LOAN, rules).alias("class"),
        "amount",
        "txn_date",
        F.col("co_code").alias("branch"),
    )


def overdraft_rows(overdrafts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return _overdraft_debts(overdrafts, by).select(
        *by, "source", "customer_id", F.lit(REVOLVING).alias("class"), F.col("debt").alias("amount"), "txn_date", "branch"
    )


def overdue_rows(overdue: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """All overdue overdraft rows, revolving, amount as given (no sign change or filter)."""
    return overdue.select(
        *by,
        F.lit(OVERDUE).alias("source"),
        normalize_customer_key(F.col("customer")).alias("customer_id"),
        F.lit(REVOLVING).alias("class"),
        coerce_amount(F.col("amount_lcy")).alias("amount"),
        "txn_date",
        F.col("co_code").alias("branch"),
    )


def card_rows(cards: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return _card_debts(cards, by).select(
        *by, "source", "customer_id", F.lit(REVOLVING).alias("class"), F.col("debt").alias("amount"), "txn_date", "branch"
    )


def guarantee_rows(guarantees: DataFrame, rules: Rules = DEFAULT_RULES, by: tuple[str, ...] = ()) -> DataFrame:
    """Remaining guarantee value, taken as already in dong whatever the currency says."""
    return guarantees.select(
        *by,
        F.lit(GUARANTEE).alias("source"),
        normalize_customer_key(F.col("customer")).alias("customer_id"),
        classify_product(F.col("limit_reference"), GUARANTEE, rules).alias("class"),
        coerce_amount(F.col("giatri_con_lai_quydoi")).alias("amount"),
        "txn_date",
        F.lit(None).cast("string").alias("branch"),
    )


def lc_rows(lcs: DataFrame, rules: Rules = DEFAULT_RULES, by: tuple[str, ...] = ()) -> DataFrame:
    """Outstanding letters of credit converted to dong, all rows kept."""
    return lcs.select(
        *by,
        F.lit(LC).alias("source"),
        normalize_customer_key(F.col("cif_id")).alias("customer_id"),
        classify_product(F.col("credit_line"), LC, rules).alias("class"),
        convert_currency(coerce_amount(F.col("os_lc_amount")), F.col("contract_ccy"), rules).alias("amount"),
        F.lit(None).cast("string").alias("txn_date"),
        F.lit(None).cast("string").alias("branch"),
    )


def funded_rows(loans, overdrafts, overdue, cards, rules: Rules = DEFAULT_RULES, by: tuple[str, ...] = ()) -> DataFrame:
    """Loans (de-duplicated), overdraft debts, overdue overdrafts and card debts stacked."""
    return (
        loan_rows(loans, rules, by)
        .unionByName(overdraft_rows(overdrafts, by))
        .unionByName(overdue_rows(overdue, by))
        .unionByName(card_rows(cards, by))
    )


def keep_reportable(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop the placeholder customers the report leaves out: '0' and missing keys for funded
    sources, the text 'null' and missing keys for letters of credit; guarantees keep all."""
    source, customer = F.col("source"), F.col("customer_id")
    funded = source.isin(*FUNDED_SOURCES) & (customer.isNull() | (customer == rules.funded_placeholder))
    lc = (source == LC) & (customer.isNull() | (customer == rules.lc_placeholder))
    return rows.filter(~(funded | lc))


def balance_rows(
    loans, overdrafts, overdue, cards, guarantees, lcs, rules: Rules = DEFAULT_RULES, by: tuple[str, ...] = ()
) -> DataFrame:
    """All six balance sources in one row shape, placeholder customers removed."""
    rows = (
        funded_rows(loans, overdrafts, overdue, cards, rules, by)
        .unionByName(guarantee_rows(guarantees, rules, by))
        .unionByName(lc_rows(lcs, rules, by))
    )
    return keep_reportable(rows, rules)


def source_part(source: str, cls: str, rules: Rules = DEFAULT_RULES, class_column: str = "class") -> Column:
    """Aggregate: strict sum of one source and class within the group."""
    present = (F.col("source") == source) & (F.col(class_column) == cls)
    return strict_sum(F.col("amount"), present, rules.null_amounts)


def funded_part(cls: str, rules: Rules = DEFAULT_RULES, class_column: str = "class") -> Column:
    """Aggregate: funded balance of one class, strict per source and added skipping nulls.

    Every sum takes memory for each customer of a task, so there are no more than needed: only
    loans have another class than revolving, and overdraft and card debts, which are never
    missing, share a sum."""
    loans = source_part(LOAN, cls, rules, class_column)
    if cls != REVOLVING:
        return loans
    debts = F.sum(F.when(F.col("source").isin(OVERDRAFT, CARD), F.col("amount")))
    return add_skip_nulls(loans, source_part(OVERDUE, cls, rules, class_column), debts)


def _strict_by(rows: DataFrame, keys: list[str], rules: Rules) -> DataFrame:
    return rows.groupBy(*keys).agg(to_money(strict_sum(F.col("amount"), null_amounts=rules.null_amounts)).alias("balance"))


def loan_balances(loans: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Outstanding loans per customer and class, strict sums over distinct loan rows."""
    return _strict_by(loan_rows(loans, rules), ["customer_id", "class"], rules)


def overdraft_balances(overdrafts: DataFrame) -> DataFrame:
    """Overdrawn amounts per customer, all revolving."""
    return _strict_by(overdraft_rows(overdrafts), ["customer_id", "class"], DEFAULT_RULES)


def overdue_overdraft_balances(overdue: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Overdue overdraft amounts per customer, strict sum, all revolving."""
    return _strict_by(overdue_rows(overdue), ["customer_id", "class"], rules)


def card_balances(cards: DataFrame) -> DataFrame:
    """Card debt per customer, all revolving."""
    return _strict_by(card_rows(cards), ["customer_id", "class"], DEFAULT_RULES)


def guarantee_balances(guarantees: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Remaining guarantee value per customer and class; no customer dropped."""
    return _strict_by(guarantee_rows(guarantees, rules), ["customer_id", "class"], rules)


def lc_balances(lcs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Letters of credit in dong per customer and class, placeholder customers dropped."""
    return _strict_by(keep_reportable(lc_rows(lcs, rules), rules), ["customer_id", "class"], rules)


def _funded_by(rows: DataFrame, keys: list[str], rules: Rules) -> DataFrame:
    return rows.groupBy(*keys).agg(
        to_money(
            add_skip_nulls(
                *[strict_sum(F.col("amount"), F.col("source") == s, rules.null_amounts) for s in FUNDED_SOURCES]
            )
        ).alias("balance")
    )


def union_funded_balances(loans, overdrafts, overdue, cards, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Funded exposure per customer and class over the four funded sources."""
    rows = keep_reportable(funded_rows(loans, overdrafts, overdue, cards, rules), rules)
    return _funded_by(rows, ["customer_id", "class"], rules)


def exposure_by_statement_date(loans, overdrafts, overdue, cards, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Funded exposure per statement date, customer and class (dates are not added up)."""
    rows = keep_reportable(funded_rows(loans, overdrafts, overdue, cards, rules), rules).withColumn(
        "statement_date", parse_statement_date(F.col("txn_date"))
    )
    return _funded_by(rows, ["statement_date", "customer_id", "class"], rules).select(
        "statement_date", "customer_id", "class", "balance"
    )


def class_totals(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``balance_rows`` added up per customer, source and class, with the same columns.

    A wide grouping by customer gives the same sums over these rows.  Grouped first, a task that
    holds many customers keeps one sum for each, not one for every column of the wide row.  The
    few totals of a customer then lie together, so the wide row is built where they are."""
    total = strict_sum(F.col("amount"), null_amounts=rules.null_amounts)
    return _deal_out(rows.groupBy("customer_id", "source", "class").agg(total.alias("amount")), "customer_id")


def pivot_columns(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Aggregates of the wide per-customer balance row, one per source and class."""
    return {
        "funded_revolving": funded_part(REVOLVING, rules),
        "funded_non_revolving": funded_part(NON_REVOLVING, rules),
        "funded_other": funded_part(OTHER, rules),
        "guarantee_revolving": source_part(GUARANTEE, REVOLVING, rules),
        "guarantee_non_revolving": source_part(GUARANTEE, NON_REVOLVING, rules),
        "lc_revolving": source_part(LC, REVOLVING, rules),
        "lc_non_revolving": source_part(LC, NON_REVOLVING, rules),
    }


def pivot_balances(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One wide row per customer with a fixed column for every source and class."""
    totals = class_totals(rows, rules)
    return totals.groupBy("customer_id").agg(*[to_money(v).alias(k) for k, v in pivot_columns(rules).items()])


def pivot_by_class(loans, overdrafts, overdue, cards, guarantees, lcs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per-class balances of every source reshaped to one row per customer."""
    return pivot_balances(balance_rows(loans, overdrafts, overdue, cards, guarantees, lcs, rules), rules)


def statement_lines(loans, overdrafts, overdue, cards, guarantees, lcs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every row of the six extracts as the balance queries read it, before anything is left
    out: amounts in dong, debts positive, accounts in credit negative.

    Loan rows equal in their six identifying columns are one line with the number of its
    ``copies``; every other row is a line of its own."""
    none = F.lit(None).cast("string")

    def shape(rows, source, contract, date, customer, branch, reference, amount, copies=F.lit(1).cast("long")):
        klass = classify_product(reference, source, rules) if reference is not None else F.lit(REVOLVING)
        return rows.select(
            F.lit(source).alias("source"),
            F.col(contract).alias("contract_id"),
            date.alias("txn_date"),
            customer.alias("customer_id"),
            branch.alias("branch"),
            (none if reference is None else reference).alias("reference"),
            klass.alias("class"),
            amount.alias("amount"),
            copies.alias("copies"),
        )

    def key(column):
        return normalize_customer_key(F.col(column))

    def money(column):
        return coerce_amount(F.col(column))

    c = F.col
    counted = typed_loans(loans).groupBy(*DISTINCT_LOAN_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    lc_amount = convert_currency(money("os_lc_amount"), c("contract_ccy"), rules)
    return (
        shape(counted, LOAN, "ld_id", c("txn_date"), c("customer_id"), c("co_code"), c("limit_refference"), c("amount"), c("copies"))
        .unionByName(shape(overdrafts, OVERDRAFT, "so_taikhoan", c("mov_date"), key("customer"), c("co_code"), None, -money("working_balance")))
        .unionByName(shape(overdue, OVERDUE, "ld_id", c("txn_date"), key("customer"), c("co_code"), None, money("amount_lcy")))
        .unionByName(shape(cards, CARD, "visa_contract", c("txn_date"), key("cif"), c("branch_code_t24"), None, -money("current_bal")))
        .unionByName(shape(guarantees, GUARANTEE, "md_id", c("txn_date"), key("customer"), none, c("limit_reference"), money("giatri_con_lai_quydoi")))
        .unionByName(shape(lcs, LC, "lc_number", none, key("cif_id"), none, c("credit_line"), lc_amount))
    )


def project_statement(loans, overdrafts, overdue, cards, guarantees, lcs) -> DataFrame:
    """The six balance statements in one row shape, every row kept, amounts as given."""
    none = F.lit(None).cast("string")

    def shape(df, source, key, reference, amount, currency, fixed):
        return df.select(
            F.lit(source).alias("source"),
            normalize_customer_key(F.col(key)).alias("customer_id"),
            (F.col(reference) if reference else none).alias("reference"),
            coerce_amount(F.col(amount)).alias("amount"),
            (F.col(currency) if currency else none).alias("currency"),
            (F.lit(REVOLVING) if fixed else none).alias("fixed_class"),
        )

    return (
        shape(loans, LOAN, "customer", "limit_refference", "amount_lcy", None, False)
        .unionByName(shape(overdrafts, OVERDRAFT, "customer", None, "working_balance", None, True))
        .unionByName(shape(overdue, OVERDUE, "customer", "limit_refference", "amount_lcy", None, True))
        .unionByName(shape(cards, CARD, "cif", None, "current_bal", None, True))
        .unionByName(shape(guarantees, GUARANTEE, "customer", "limit_reference", "giatri_con_lai_quydoi", "currency", False))
        .unionByName(shape(lcs, LC, "cif_id", "credit_line", "os_lc_amount", "contract_ccy", False))
    )
