"""Product codes of limit references and their revolving class."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from limitledger.functions.amounts import MONEY
from limitledger.rules import DEFAULT_RULES, NON_REVOLVING, OTHER, REVOLVING, Rules


def extract_product_code(reference: Column, ref_format: str = "text") -> Column:
    """Four-character product code: characters 1-4 of a 7-character reference
    (``CCCC.SS``), characters 3-6 of a 9-character one (``PPCCCC.SS``), else null.

    ``ref_format="numeric"`` reads references as a numeric column would hold them: digits with
    an optional point and decimals, spaces around them aside, lose leading zeros and the
    zeros that end the decimals.  Any other reference stays as it is."""
    if ref_format == "numeric":
        number = F.trim(reference)
        number = F.regexp_replace(number, r"^0+(?=[0-9])", "")
        number = F.regexp_replace(number, r"(\.[0-9]*?)0+\z", "$1")
        number = F.regexp_replace(number, r"\.\z", "")
        reference = F.when(reference.rlike(r"^ *[0-9]+(\.[0-9]*)? *\z"), number).otherwise(reference)
    elif ref_format != "text":
        raise ValueError(f"ref_format is 'text' or 'numeric', not {ref_format!r}")
    n = F.length(reference)
    return F.when(n == 7, F.substring(reference, 1, 4)).when(n == 9, F.substring(reference, 3, 4))


def classify_code(code: Column, default: str, rules: Rules = DEFAULT_RULES) -> Column:
    """Class of a product code by the two product lists, ``default`` for anything else."""
    return (
        F.when(code.isin(*rules.revolving_products), F.lit(REVOLVING))
        .when(code.isin(*rules.non_revolving_products), F.lit(NON_REVOLVING))
        .otherwise(F.lit(default))
    )


# Fallback class of a reference whose code is on neither list, per balance source.
DEFAULT_CLASS = {"loan": OTHER, "guarantee": REVOLVING, "lc": REVOLVING}


def classify_product(reference: Column, source: str, rules: Rules = DEFAULT_RULES) -> Column:
    """Class of a balance reference for ``source`` ('loan', 'guarantee' or 'lc')."""
    return classify_code(extract_product_code(reference, rules.reference_format), DEFAULT_CLASS[source], rules)


def known_code(code: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """True when the code is on one of the two product lists."""
    return F.coalesce(
        code.isin(*rules.revolving_products) | code.isin(*rules.non_revolving_products), F.lit(False)
    )


def convert_currency(amount: Column, currency: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Amount in dong: multiplied by the fixed rate of its exact currency text, unchanged for
    any other or missing currency."""
    rate = None
    for ccy, value in rules.lc_rates:
        rate = (F if rate is None else rate).when(currency == ccy, F.lit(Decimal(value)))
    converted = amount * rate.otherwise(F.lit(Decimal(1)))
    return converted.try_cast(MONEY)
