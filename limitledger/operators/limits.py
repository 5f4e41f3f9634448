"""Limit statement operators: decode, filter, pick the current version, subtotal per customer.

A limit line belongs to at most one branch:

* ``parent``: parent code other than ``000`` with child code ``0000``;
* ``child``: stand-alone product limit, parent ``000``, child code not excluded, batch date
  present and not excluded;
* ``card``: parent ``000`` with a card child code.

Only live lines count (positive amount, expiry text not before the statement date), and per
branch, customer and code only the highest serial.  ``customer_limit_summary`` runs the whole
chain as one plan: a narrow decode, one window shuffle for the version pick (with partial
top-1 before the exchange) and one aggregation per customer (with partial aggregation), so a
customer holding many lines never lands whole in one task.

``by`` names further columns that part the lines, such as the close of an archive: versions,
parents and totals are then judged within each of their values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from limitledger.functions import (
    child_code,
    coerce_amount,
    normalize_customer_key,
    parent_code,
    serial,
    statement_ymd,
    strict_sum,
    sum_or_zero,
    to_money,
)
from limitledger.rules import DEFAULT_RULES, Rules

PARENT, CHILD, CARD = "parent", "child", "card"

AMOUNT_COLUMNS = ("revolving_limit", "non_revolving_limit", "revolving_available", "non_revolving_available")

SUMMARY_COLUMNS = (
    "customer_id",
    "revolving_limit",
    "non_revolving_limit",
    "total_limit",
    "revolving_available",
    "non_revolving_available",
    "total_available",
)


def split_limit_id(limits: DataFrame) -> DataFrame:
    """Parent code, child (product) code and serial of every limit line."""
    lid = F.col("limit_id")
    return limits.select(
        "limit_id",
        "liability_number",
        parent_code(lid).alias("parent_code"),
        child_code(lid).alias("child_code"),
        serial(lid).alias("serial"),
    )


def _is_live() -> Column:
    return F.coalesce(
        (F.col("amount") > 0) & (F.col("expiry_date") >= F.col("statement_ymd")), F.lit(False)
    )


def _structural_branch(rules: Rules) -> Column:
    """Branch the codes give.  Only a 21-character identifier has a 3-character parent and a
    4-character child code, so only such lines can fit a branch; for them the codes sit at
    fixed positions 12-14 and 15-18."""
    lid = F.col("limit_id")
    parent, child = F.substring(lid, 12, 3), F.substring(lid, 15, 4)
    return F.when(
        F.length(lid) == 21,
        F.when((parent != "000") & (child == "0000"), F.lit(PARENT))
        .when((parent == "000") & child.isin(*rules.card_codes), F.lit(CARD))
        .when((parent == "000") & ~child.isin(*rules.excluded_child_codes), F.lit(CHILD)),
    )


def _batch_excluded(rules: Rules) -> Column:
    date_time = F.col("date_time")
    return date_time.isNull() | date_time.isin(*rules.excluded_batch_dates)


def decode_limit_lines(limits: DataFrame, rules: Rules = DEFAULT_RULES, by: tuple[str, ...] = ()) -> DataFrame:
    """Every limit line with its typed amounts, codes, normalised customer, liveness and branch.

    ``branch`` is null when the line fits no branch or, for stand-alone limits, when its
    batch date is missing or excluded; ``fits`` keeps the branch the codes alone give.
    """
    lid = F.col("limit_id")
    decoded = limits.select(
        *by,
        "limit_id",
        "liability_number",
        "txn_date",
        "expiry_date",
        "reducing_limit",
        "date_time",
        statement_ymd(F.col("txn_date")).alias("statement_ymd"),
        coerce_amount(F.col("internal_amount")).alias("amount"),
        coerce_amount(F.col("avail_amt")).alias("available"),
        parent_code(lid).alias("parent_code"),
        child_code(lid).alias("child_code"),
        serial(lid).alias("serial"),
        normalize_customer_key(F.col("liability_number")).alias("customer_id"),
    )
    fits = _structural_branch(rules)
    return decoded.withColumns(
        {
            "live": _is_live(),
            "fits": fits,
            "branch": F.when((fits == CHILD) & _batch_excluded(rules), F.lit(None)).otherwise(fits),
            "family": F.when(fits == PARENT, F.col("parent_code")).otherwise(F.col("child_code")),
        }
    )


def filter_live_limits(limits: DataFrame) -> DataFrame:
    """Limit lines in force on their own statement date (amount > 0, expiry text >= date)."""
    return decode_limit_lines(limits).filter("live").select(
        "limit_id",
        "liability_number",
        "txn_date",
        "expiry_date",
        "reducing_limit",
        "statement_ymd",
        "amount",
        "available",
    )


_BRANCH_COLUMNS = ("limit_id", "customer_id", "{family}", "serial", "amount", "available", "reducing_limit")


def _branch_rows(limits: DataFrame, branch: str, family: str, rules: Rules) -> DataFrame:
    cols = [c.format(family=family) for c in _BRANCH_COLUMNS]
    return decode_limit_lines(limits, rules).filter(F.col("live") & (F.col("branch") == branch)).select(*cols)


def filter_parent_limits(limits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Live parent limit lines."""
    return _branch_rows(limits, PARENT, "parent_code", rules)


def filter_child_limits(limits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Live stand-alone product limits outside the excluded codes and batch dates."""
    return _branch_rows(limits, CHILD, "child_code", rules)


def filter_card_limits(limits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Live card limit lines (no batch date test)."""
    return _branch_rows(limits, CARD, "child_code", rules)


def exclude_cards_under_parent(cards: DataFrame, parents: DataFrame) -> DataFrame:
    """Card lines of customers holding no live parent limit (null-safe on customer_id)."""
    holders = parents.select(F.col("customer_id").alias("parent_customer")).distinct()
    return cards.join(
        holders, cards["customer_id"].eqNullSafe(holders["parent_customer"]), "left_anti"
    )


def version_order() -> list[Column]:
    """Order of candidate versions within one branch, customer and family: highest serial,
    then greater amount, available and flag (nulls last), then the greatest expiry text; the
    limit id makes the choice deterministic among lines equal in all of these."""
    return [
        F.col("serial").desc(),
        F.col("amount").desc_nulls_last(),
        F.col("available").desc_nulls_last(),
        F.col("reducing_limit").desc_nulls_last(),
        F.col("expiry_date").desc_nulls_last(),
        F.col("limit_id").desc_nulls_last(),
    ]


VERSION_KEYS = ("branch", "customer_id", "family")
VERSION_FIELDS = ("serial", "amount", "available", "reducing_limit", "expiry_date", "limit_id")

# Largest number of identical rows one task emits when copies are written back out.
COPY_CHUNK_ROWS = 100_000


def pick_latest(candidates: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Keep the first row of ``version_order`` per branch, customer and family."""
    window = Window.partitionBy(*by, *VERSION_KEYS).orderBy(*version_order())
    return candidates.withColumn("_version", F.row_number().over(window)).filter("_version = 1").drop("_version")


def repeat_rows(rows: DataFrame, copies: str, chunk_rows: int = COPY_CHUNK_ROWS) -> DataFrame:
    """Every row ``copies`` times (rows with zero or null copies vanish), without the count.

    A row first becomes one descriptor per chunk of at most ``chunk_rows`` copies; the
    descriptors are hash-spread before they are expanded, so a count in the billions is
    written out by many tasks, not by the one that computed it."""
    n = F.col(copies).cast("long")
    chunk = F.lit(chunk_rows).cast("long")
    last_chunk = F.floor((n - 1) / chunk).cast("long")
    described = rows.filter(n > 0).withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)))
    sized = described.withColumn("_size", F.least(chunk, n - F.col("_chunk") * chunk))
    spread = sized.repartition(*[F.col(f"`{c}`") for c in rows.columns if c != copies], F.col("_chunk"))
    expanded = spread.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_size"))))
    return expanded.drop(copies, "_chunk", "_size", "_copy")


def superseded_versions(candidates: DataFrame) -> DataFrame:
    """Candidate lines that are not the chosen version of their branch, customer and family:
    every line that differs from the chosen one, and all but one of the lines identical to it.

    The choice is the skew-safe top-1 of ``pick_latest``; lines meet their group's choice in
    an equi-join (a hot group on the candidate side is split by adaptive execution).  Equal
    output lines are then counted with a partial aggregate, one less for the chosen line, and
    written back out by ``repeat_rows``.  Returns ``limit_id`` and ``customer_id``."""
    chosen = pick_latest(candidates).select(
        *[F.col(c).alias(f"_chosen_{c}") for c in VERSION_KEYS + VERSION_FIELDS]
    )
    same_group = reduce(lambda a, b: a & b, [candidates[c].eqNullSafe(chosen[f"_chosen_{c}"]) for c in VERSION_KEYS])
    same_line = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_chosen_{c}")) for c in VERSION_FIELDS])
    paired = candidates.join(chosen, same_group, "inner").select(*VERSION_KEYS, "limit_id", same_line.alias("_chosen"))
    counted = paired.groupBy(*VERSION_KEYS, "limit_id", "_chosen").agg(
        (F.count(F.lit(1)) - F.when(F.col("_chosen"), 1).otherwise(0)).alias("_copies")
    )
    return repeat_rows(counted.select("limit_id", "customer_id", "_copies"), "_copies")


def live_branch_lines(limits: DataFrame, rules: Rules = DEFAULT_RULES, by: tuple[str, ...] = ()) -> DataFrame:
    """Live lines that fit a branch, cards under a parent included."""
    return decode_limit_lines(limits, rules, by).filter(F.col("live") & F.col("branch").isNotNull())


def drop_covered_cards(groups: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Rows without the cards of customers that hold a parent limit.

    ``groups`` has one row per branch, customer and family, so a customer's rows are bounded
    by the number of codes and one window over them needs no second read of the lines."""
    holds_parent = F.max((F.col("branch") == PARENT).cast("int")).over(Window.partitionBy(*by, "customer_id")) > 0
    return groups.withColumn("_covered", (F.col("branch") == CARD) & holds_parent).filter("not _covered").drop("_covered")


def current_limits(limits: DataFrame, rules: Rules = DEFAULT_RULES, by: tuple[str, ...] = ()) -> DataFrame:
    """The chosen line of every live limit with all of its decoded columns, in one read."""
    return drop_covered_cards(pick_latest(live_branch_lines(limits, rules, by), by), by)


def latest_limit_version(limits: DataFrame, rules: Rules = DEFAULT_RULES, by: tuple[str, ...] = ()) -> DataFrame:
    """The current version of every live limit: one row per branch, customer and family."""
    return current_limits(limits, rules, by).select(
        *by, "branch", "customer_id", "family", "serial", "limit_id", "amount", "available", "reducing_limit"
    )


def _flag(value: str) -> Column:
    return F.col("reducing_limit") == value


def _all_or_nothing(is_parent: Column) -> Column:
    """Aggregate: available amount of a customer's parents, 0 unless every one is revolving."""
    available = F.col("available")
    usable = F.count(F.when(is_parent & _flag("N") & available.isNotNull(), 1))
    total = F.greatest(F.lit(0), sum_or_zero(F.when(is_parent, available)))
    return F.when(F.count(F.when(is_parent, 1)) == usable, total).otherwise(F.lit(0))


def _parent_aggregates(is_parent: Column, rules: Rules) -> dict[str, Column]:
    amount, available = F.col("amount"), F.col("available")
    if rules.parent_availability == "additive":
        revolving = F.greatest(F.lit(0), sum_or_zero(F.when(is_parent & _flag("N"), available)))
    else:
        revolving = _all_or_nothing(is_parent)
    return {
        "revolving_limit": sum_or_zero(F.when(is_parent & _flag("N"), amount)),
        "non_revolving_limit": sum_or_zero(F.when(is_parent & _flag("Y"), amount)),
        "revolving_available": revolving,
        "non_revolving_available": F.greatest(
            F.lit(0), sum_or_zero(F.when(is_parent & _flag("Y"), available))
        ),
    }


def _child_aggregates(is_child: Column) -> dict[str, Column]:
    amount, available = F.col("amount"), F.col("available")
    flagless = F.count(F.when(is_child & F.col("reducing_limit").isNull(), 1)) > 0
    return {
        "revolving_limit": F.when(~flagless, sum_or_zero(F.when(is_child & _flag("N"), amount))),
        "non_revolving_limit": F.when(~flagless, sum_or_zero(F.when(is_child & _flag("Y"), amount))),
        "revolving_available": sum_or_zero(F.when(is_child & _flag("N"), available)),
        "non_revolving_available": F.greatest(
            F.lit(0), sum_or_zero(F.when(is_child & _flag("Y"), available))
        ),
    }


def _card_aggregates(is_card: Column, rules: Rules) -> dict[str, Column]:
    return {
        "revolving_limit": sum_or_zero(F.when(is_card, F.col("amount"))),
        "non_revolving_limit": F.lit(0),
        "revolving_available": strict_sum(F.col("available"), is_card, rules.null_amounts),
        "non_revolving_available": F.lit(0),
    }


def _subtotals(chosen: DataFrame, branch: str, aggs: dict[str, Column]) -> DataFrame:
    rows = chosen.filter(F.col("branch") == branch)
    return rows.groupBy("customer_id").agg(*[to_money(aggs[c]).alias(c) for c in AMOUNT_COLUMNS])


def parent_limit_totals(limits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per customer, granted and available amounts of the current parent limits."""
    return _subtotals(latest_limit_version(limits, rules), PARENT, _parent_aggregates(F.lit(True), rules))


def child_limit_totals(limits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per customer, granted and available amounts of the current stand-alone limits."""
    return _subtotals(latest_limit_version(limits, rules), CHILD, _child_aggregates(F.lit(True)))


def card_limit_totals(limits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per customer, granted and available amounts of the current card limits, all revolving."""
    return _subtotals(latest_limit_version(limits, rules), CARD, _card_aggregates(F.lit(True), rules))


def union_limit_totals(parent: DataFrame, child: DataFrame, card: DataFrame) -> DataFrame:
    """Stack the three subtotals and sum per customer, skipping nulls (0 when all are null)."""
    stacked = parent.unionByName(child).unionByName(card)
    return stacked.groupBy("customer_id").agg(*[to_money(sum_or_zero(F.col(c))).alias(c) for c in AMOUNT_COLUMNS])


def derive_limit_totals(totals: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Add total granted and total available to the four per-class amounts."""
    return totals.select(
        *by,
        "customer_id",
        "revolving_limit",
        "non_revolving_limit",
        to_money(F.col("revolving_limit") + F.col("non_revolving_limit")).alias("total_limit"),
        "revolving_available",
        "non_revolving_available",
        to_money(F.col("revolving_available") + F.col("non_revolving_available")).alias("total_available"),
    )


def version_totals(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Aggregates of a customer's amounts over its chosen versions of all three branches.

    Cards are picked before the parent exclusion here; since a customer keeps all of its
    cards or none, masking them by a per-customer ``has_parent`` flag gives the same sums as
    removing them first.
    """
    branch = F.col("branch")
    has_parent = F.max((branch == PARENT).cast("int")) > 0
    parts = {
        PARENT: _parent_aggregates(branch == PARENT, rules),
        CHILD: _child_aggregates(branch == CHILD),
        CARD: _card_aggregates(branch == CARD, rules),
    }
    totals = {}
    for column in AMOUNT_COLUMNS:
        card_part = F.when(~has_parent, parts[CARD][column])
        totals[column] = to_money(
            F.coalesce(parts[PARENT][column], F.lit(0))
            + F.coalesce(parts[CHILD][column], F.lit(0))
            + F.coalesce(card_part, F.lit(0))
        )
    return totals


def customer_limit_totals(limits: DataFrame, rules: Rules = DEFAULT_RULES, by: tuple[str, ...] = ()) -> DataFrame:
    """Per customer, the amounts of its parent, stand-alone and card limits together."""
    chosen = pick_latest(live_branch_lines(limits, rules, by), by)
    return chosen.groupBy(*by, "customer_id").agg(*[total.alias(c) for c, total in version_totals(rules).items()])


def customer_limit_summary(limits: DataFrame, rules: Rules = DEFAULT_RULES, by: tuple[str, ...] = ()) -> DataFrame:
    """Per customer: revolving, non-revolving and total limit granted and still available.

    Row order and exact repeated rows do not change the result; no amount is null.
    """
    return derive_limit_totals(customer_limit_totals(limits, rules, by), by)


def customer_limit_summary_composed(limits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The summary written step by step from the branch subtotals (same result as
    ``customer_limit_summary``; kept as the readable reference form)."""
    return derive_limit_totals(
        union_limit_totals(
            parent_limit_totals(limits, rules),
            child_limit_totals(limits, rules),
            card_limit_totals(limits, rules),
        )
    )


def nested_child_limits(limits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Live product limits nested under a parent, which the summary ignores."""
    lines = decode_limit_lines(limits, rules).filter(
        F.col("live")
        & (F.length("limit_id") == 21)
        & (F.col("parent_code") != "000")
        & (F.col("child_code") != "0000")
    )
    return lines.groupBy("customer_id", "parent_code").agg(
        F.count(F.lit(1)).alias("children"),
        to_money(F.sum("amount")).alias("amount"),
        to_money(sum_or_zero(F.col("available"))).alias("available"),
    )


def limit_serial_ties(limits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Groups whose highest serial appears on differing lines (amount, available, flag)."""
    variants = live_branch_lines(limits, rules).groupBy(
        *VERSION_KEYS, "serial", "amount", "available", "reducing_limit"
    ).agg(F.count(F.lit(1)).alias("copies"))
    serials = variants.groupBy(*VERSION_KEYS, "serial").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("rows")
    )
    top = serials.groupBy(*VERSION_KEYS).agg(F.max(F.struct("serial", "versions", "rows")).alias("top"))
    return drop_covered_cards(top).select(*VERSION_KEYS, "top.*").filter("versions > 1")


def dropped_limit_audit(limits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every limit line left out of the summary with the first reason that holds."""
    lines = decode_limit_lines(limits, rules)
    holders = (
        lines.filter(F.col("live") & (F.col("branch") == PARENT))
        .select(F.col("customer_id").alias("parent_customer"))
        .distinct()
        .withColumn("has_parent", F.lit(True))
    )
    flagged = lines.join(holders, lines["customer_id"].eqNullSafe(holders["parent_customer"]), "left")
    reason = (
        F.when(F.length("limit_id") != 21, F.lit("malformed_id"))
        .when(F.col("fits").isNull(), F.lit("no_branch"))
        .when(F.col("branch").isNull(), F.lit("batch_excluded"))
        .when(~F.col("live"), F.lit("not_live"))
        .when((F.col("branch") == CARD) & F.coalesce(F.col("has_parent"), F.lit(False)), F.lit("card_under_parent"))
    )
    tagged = flagged.withColumn("reason", reason)
    older = superseded_versions(tagged.filter(F.col("reason").isNull())).withColumn("reason", F.lit("older_version"))
    return tagged.filter(F.col("reason").isNotNull()).select("limit_id", "customer_id", "reason").unionByName(older)


def limit_expiry_ladder(limits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Current granted limits by branch and expiry month (``YYYYMM``, or 'none')."""
    chosen = current_limits(limits, rules)
    expiry = F.col("expiry_date")
    month = F.when(expiry.rlike(r"^[0-9]{8}\z"), F.substring(expiry, 1, 6)).otherwise(F.lit("none"))
    return chosen.groupBy("branch", month.alias("expiry_month")).agg(
        F.count(F.lit(1)).alias("limits"), to_money(F.sum("amount")).alias("amount")
    )
