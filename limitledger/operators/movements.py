"""What changed between consecutive closes of an archive: loans, overdue contracts and limits.

Rows of an archive carry the ``close_date`` of their close, text that sorts by date.  To compare
each close with the next one, every row is counted at its own close and once more at the
neighbouring one, and a single grouping then holds both states of a contract.  No archive
joins itself, and the only table sent to all tasks has one row per close.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limitledger.functions import classify_product, coerce_amount, sum_or_zero, to_money
from limitledger.operators.analytics import days_overdue, overdue_bucket
from limitledger.operators.balances import LOAN, distinct_loans
from limitledger.operators.limits import current_limits
from limitledger.rules import DEFAULT_RULES, Rules

CLOSE = "close_date"


def with_neighbours(rows: DataFrame, archive: DataFrame) -> DataFrame:
    """``rows`` with the ``previous_close`` and ``next_close`` of their close among those of the
    archive, null at either end.  The table of closes has one row per close and is broadcast."""
    in_order = Window.orderBy(CLOSE)
    closes = archive.select(CLOSE).distinct().select(
        CLOSE, F.lag(CLOSE).over(in_order).alias("previous_close"), F.lead(CLOSE).over(in_order).alias("next_close")
    )
    return rows.join(F.broadcast(closes), CLOSE)


def _at_both_closes(rows: DataFrame, archive: DataFrame) -> DataFrame:
    """Each row at its own close (``now``) and as the earlier state at the next one (not ``now``).

    The earliest close has nothing to be compared with, so it is left out."""
    here = F.struct(F.col(CLOSE).alias("at"), F.lit(True).alias("now"))
    there = F.struct(F.col("next_close").alias("at"), F.lit(False).alias("now"))
    at_next = F.when(F.col("next_close").isNotNull(), there)
    at_own = F.when(F.col("previous_close").isNotNull(), here)
    paired = with_neighbours(rows, archive).withColumn("_at", F.explode(F.array_compact(F.array(at_own, at_next))))
    return paired.withColumns({CLOSE: F.col("_at.at"), "now": F.col("_at.now")}).drop("_at", "previous_close", "next_close")


def loan_book_movement(loans: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The loan book of each close explained from the close before it, per branch and class.

    A position is one contract at one branch and class, its balance the sum over the close's
    distinct loan rows, unreadable amounts counting as 0.  ``opening + new + increased -
    decreased - ended = closing``.  ``loans`` are loan rows with their ``close_date``.
    """
    rows = distinct_loans(loans, (CLOSE,)).select(
        CLOSE, "ld_id", F.col("co_code").alias("branch"),
        classify_product(F.col("limit_refference"), LOAN, rules).alias("class"),
        F.coalesce("amount", F.lit(0)).alias("amount"),
    )
    now, amount = F.col("now"), F.col("amount")
    positions = _at_both_closes(rows, loans).groupBy(CLOSE, "ld_id", "branch", "class").agg(
        sum_or_zero(F.when(~now, amount)).alias("opening"),
        sum_or_zero(F.when(now, amount)).alias("closing"),
        F.max(~now).alias("was_there"),
        F.max(now).alias("is_there"),
    )
    opening, closing = F.col("opening"), F.col("closing")
    stayed, rise = F.col("was_there") & F.col("is_there"), closing - opening

    def total(value: Column, where: Column | None = None) -> Column:
        return to_money(sum_or_zero(value if where is None else F.when(where, value)))

    return positions.groupBy(CLOSE, "branch", "class").agg(
        total(opening).alias("opening"),
        total(closing, ~F.col("was_there")).alias("new"),
        total(rise, stayed & (rise > 0)).alias("increased"),
        total(-rise, stayed & (rise < 0)).alias("decreased"),
        total(opening, ~F.col("is_there")).alias("ended"),
        total(closing).alias("closing"),
    )


LEFT = "left"


def overdue_roll_rates(overdue: DataFrame) -> DataFrame:
    """Share of the overdue contracts of each bucket that are in another bucket, or no longer
    overdue ('left'), at the next close.

    Within a close a contract counts once, at its greatest number of days and its greatest
    readable amount (0 without one).  The last close has no next one and gives no rows.
    ``overdue`` are overdue rows with their ``close_date``.
    """
    rows = overdue.select(
        CLOSE, "ld_id", days_overdue(F.col("overdue_days")).alias("days"), coerce_amount(F.col("amount_lcy")).alias("amount")
    )
    # A contract's rows at a close count there as its later state and at the next as its earlier one.
    now = F.col("now")
    contracts = _at_both_closes(rows.withColumn("own_close", F.col(CLOSE)), overdue).groupBy(CLOSE, "ld_id").agg(
        F.max(F.when(~now, F.col("own_close"))).alias("from_close"),
        F.max(F.when(~now, F.col("days"))).alias("from_days"),
        F.max(F.when(~now, F.col("amount"))).alias("amount"),
        F.max(now).alias("stayed"),
        F.max(F.when(now, F.col("days"))).alias("to_days"),
    )
    moves = contracts.filter(F.col("from_close").isNotNull()).select(
        F.col("from_close").alias(CLOSE),
        overdue_bucket(F.col("from_days")).alias("from_bucket"),
        F.when(F.col("stayed"), overdue_bucket(F.col("to_days"))).otherwise(F.lit(LEFT)).alias("to_bucket"),
        "amount",
    )
    counted = moves.groupBy(CLOSE, "from_bucket", "to_bucket").agg(
        F.count(F.lit(1)).alias("contracts"), to_money(sum_or_zero(F.col("amount"))).alias("amount")
    )
    # At most seven rows share a close and bucket here.
    all_from = F.sum("contracts").over(Window.partitionBy(CLOSE, "from_bucket"))
    return counted.withColumn("rate", F.col("contracts").cast("double") / all_from)


def limit_change_log(limits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every limit granted, raised, cut, expired or ended between consecutive closes.

    The limits of a close are the versions its summary counts, one per branch, customer and
    family.  A limit that is gone 'expired' if its expiry lies before the close, else it
    'ended', as a card does that a parent limit now covers.  ``limits`` are limit lines with
    their ``close_date``.
    """
    held = current_limits(limits, rules, (CLOSE,)).select(CLOSE, "branch", "customer_id", "family", "amount", "expiry_date")
    now = F.col("now")
    states = _at_both_closes(held, limits).groupBy(CLOSE, "branch", "customer_id", "family").agg(
        F.max(F.when(~now, F.col("amount"))).alias("previous_amount"),
        F.max(F.when(now, F.col("amount"))).alias("amount"),
        F.max(F.when(~now, F.col("expiry_date"))).alias("previous_expiry"),
    )
    before, after = F.col("previous_amount"), F.col("amount")
    change = (
        F.when(before.isNull(), F.lit("new"))
        .when(after > before, F.lit("raised"))
        .when(after < before, F.lit("cut"))
        .when(after.isNull() & (F.col("previous_expiry") < F.col(CLOSE)), F.lit("expired"))
        .when(after.isNull(), F.lit("ended"))
    )
    return states.withColumn("change", change).filter("change IS NOT NULL").select(
        CLOSE, "branch", "customer_id", "family", "change", "previous_amount", "amount"
    )
