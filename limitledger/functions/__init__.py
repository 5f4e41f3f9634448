"""Column expressions shared by every operator; all are built-in Spark functions."""

from limitledger.functions.amounts import (
    MONEY,
    add_skip_nulls,
    coerce_amount,
    floor_at_zero,
    strict_sum,
    sum_or_zero,
    to_money,
)
from limitledger.functions.dates import parse_statement_date, parse_ymd_date, statement_ymd
from limitledger.functions.keys import is_missing_key, normalize_customer_key
from limitledger.functions.limit_id import child_code, parent_code, serial
from limitledger.functions.products import (
    classify_code,
    classify_product,
    convert_currency,
    extract_product_code,
    known_code,
)

__all__ = [
    "MONEY",
    "add_skip_nulls",
    "child_code",
    "classify_code",
    "classify_product",
    "coerce_amount",
    "convert_currency",
    "extract_product_code",
    "floor_at_zero",
    "is_missing_key",
    "known_code",
    "normalize_customer_key",
    "parent_code",
    "parse_statement_date",
    "parse_ymd_date",
    "serial",
    "statement_ymd",
    "strict_sum",
    "sum_or_zero",
    "to_money",
]
