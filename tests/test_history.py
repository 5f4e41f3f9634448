"""Exposure and breach histories over hand-built report snapshots."""

import datetime as dt
from decimal import Decimal

from limitledger.operators.analytics import customer_exposure_history, limit_breach_history
from limitledger.operators.report import REPORT_COLUMNS

D1, D2, D3, D4 = (dt.date(2026, 4, d) for d in (24, 27, 28, 29))


def _history(spark, rows):
    schema = ", ".join(f"{c} {'string' if c == 'customer_id' else 'decimal(24,4)'}" for c in REPORT_COLUMNS)
    full = []
    for date, customer, limit, funded_rev, guarantee in rows:
        values = dict.fromkeys(REPORT_COLUMNS)
        values.update(
            customer_id=customer,
            revolving_limit=Decimal(limit),
            non_revolving_limit=Decimal(0),
            total_limit=Decimal(limit),
            funded_revolving=None if funded_rev is None else Decimal(funded_rev),
            guarantee_revolving=None if guarantee is None else Decimal(guarantee),
        )
        full.append(tuple(values[c] for c in REPORT_COLUMNS) + (date,))
    return spark.createDataFrame(full, schema + ", snapshot_date date")


# Made-up snapshots: customer A over its revolving limit at the 1st, 2nd and 4th close;
# B never over and missing at the 3rd close; the null customer over at the 2nd and 3rd.
ROWS = [
    (D1, "A", 100, 150, None), (D2, "A", 100, 120, 5), (D3, "A", 100, 90, None), (D4, "A", 100, 101, None),
    (D1, "B", 50, None, 10), (D2, "B", 50, 20, None), (D4, "B", 60, 60, None),
    (D1, None, 10, 5, None), (D2, None, 10, 11, None), (D3, None, 10, 12, None),
]


def test_breach_history_counts_runs_of_closes(spark):
    got = {
        (r["snapshot_date"], r["customer_id"]): (r["over_since"], r["closes_over"], r["excess"])
        for r in limit_breach_history(_history(spark, ROWS)).collect()
    }
    assert got == {
        (D1, "A"): (D1, 1, Decimal(50)),
        (D2, "A"): (D1, 2, Decimal(20)),
        (D4, "A"): (D4, 1, Decimal(1)),
        (D2, None): (D2, 1, Decimal(1)),
        (D3, None): (D2, 2, Decimal(2)),
    }


def test_exposure_history_reports_change_since_previous_snapshot(spark):
    got = {
        (r["snapshot_date"], r["customer_id"]): (r["exposure"], r["contingent"], r["previous_date"], r["exposure_change"], r["limit_change"])
        for r in customer_exposure_history(_history(spark, ROWS)).collect()
    }
    assert got[(D1, "A")] == (Decimal(150), Decimal(0), None, None, None)
    assert got[(D2, "A")] == (Decimal(125), Decimal(5), D1, Decimal(-25), Decimal(0))
    assert got[(D4, "B")] == (Decimal(60), Decimal(0), D2, Decimal(40), Decimal(10))
    assert got[(D3, None)] == (Decimal(12), Decimal(0), D2, Decimal(1), Decimal(0))
    assert len(got) == len(ROWS)
