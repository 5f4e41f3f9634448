"""Business rules of the limit and exposure report, gathered in one frozen object.

Every value here is configuration: product code lists, card and excluded codes, the excluded
batch date and the fixed exchange rates. Operators take a ``Rules`` argument and default to
``DEFAULT_RULES``, so a bank with other product lists can pass its own.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

# Four-character product codes of revolving facilities.
REVOLVING_PRODUCTS = (
    "1000", "1100", "1200", "1300", "1400", "1500", "1600", "1700", "3000", "3500", "4000",
    "4200", "4600", "4700", "4800", "6000", "6100", "6200", "6300", "6400", "6500", "6600",
    "6700", "6800", "6900", "7000", "7100", "7200", "7300", "7400", "7500",
)

# Four-character product codes of non-revolving facilities.
NON_REVOLVING_PRODUCTS = (
    "2000", "2100", "2200", "2300", "2400", "2500", "2600", "2700", "3100", "3600", "5000",
    "5100", "5200", "8000", "8100", "8200", "8300", "8400", "8500", "8600", "8700", "8800",
    "8900", "9000", "9100", "9200", "9300", "9400", "9500", "9700",
)

# Child codes of card limits.
CARD_CODES = ("0100", "4200")

# Child codes that never count as a stand-alone limit (parent line, cards, excluded products).
EXCLUDED_CHILD_CODES = ("0000", "0100", "4200", "8000", "9700", "5900", "5999")

# Batch dates (DATE_TIME) whose stand-alone limits are left out.
EXCLUDED_BATCH_DATES = ("20250830",)

# Fixed conversion rates to dong for letters of credit, by exact currency text.
LC_RATES = {"USD": Decimal("26000"), "EUR": Decimal("31000")}

REVOLVING = "revolving"
NON_REVOLVING = "non_revolving"
OTHER = "other"
CLASSES = (REVOLVING, NON_REVOLVING, OTHER)


# The choices of each optional rule, the standing one first.
OPTIONS = {
    "parent_availability": ("all_or_nothing", "additive"),
    "null_amounts": ("void", "skip"),
    "reference_format": ("text", "numeric"),
}


@dataclass(frozen=True)
class Rules:
    revolving_products: tuple[str, ...] = REVOLVING_PRODUCTS
    non_revolving_products: tuple[str, ...] = NON_REVOLVING_PRODUCTS
    card_codes: tuple[str, ...] = CARD_CODES
    excluded_child_codes: tuple[str, ...] = EXCLUDED_CHILD_CODES
    excluded_batch_dates: tuple[str, ...] = EXCLUDED_BATCH_DATES
    lc_rates: tuple[tuple[str, Decimal], ...] = tuple(LC_RATES.items())
    funded_placeholder: str = "0"
    lc_placeholder: str = "null"
    # "all_or_nothing": one non-revolving parent voids the revolving availability of all parents
    # of the customer; "additive": the revolving parents are added up.
    parent_availability: str = "all_or_nothing"
    # "void": one unreadable amount makes the total of its source, customer and class null;
    # "skip": unreadable amounts are left out of the totals.
    null_amounts: str = "void"
    # "text": limit references are read as delivered; "numeric": references that are numbers
    # are written without the zeros that do not count before their product code is read.
    reference_format: str = "text"

    def __post_init__(self):
        for option, choices in OPTIONS.items():
            if getattr(self, option) not in choices:
                raise ValueError(f"{option} is one of {choices}, not {getattr(self, option)!r}")


DEFAULT_RULES = Rules()
