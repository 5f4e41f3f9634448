"""The early warning on an invented archive in which borrowers with many loans fall behind."""

import pytest
from golden import frame

from limitledger.operators.scoring import overdue_early_warning

CLOSES = ("20260131", "20260228", "20260331", "20260429")


@pytest.fixture(scope="module")
def snapshots(spark):
    loans, overdue = ["CLOSE_DATE$CUSTOMER$CO_CODE$AMOUNT_LCY"], ["CLOSE_DATE$CUSTOMER"]
    for turn, close in enumerate(CLOSES):
        for customer in range(1, 61):
            busy = customer % 3 == 0
            loans += [f"{close}$00{customer}$B1$100"] * (9 if busy else 1)
            # Every busy borrower is behind at one of the closes, the others never.
            if busy and customer % 4 == turn:
                overdue.append(f"{close}${customer}")
        loans += [f"{close}$0$B1$1", f"{close}$NA$B1$1"]
    limits = "CLOSE_DATE$LIABILITY_NUMBER$INTERNAL_AMOUNT$AVAIL_AMT\n20260131$1$100$50"
    return [frame(spark, text) for text in (limits, "\n".join(loans), "\n".join(overdue))]


def test_borrowers_who_turn_overdue_score_higher(snapshots):
    rows = overdue_early_warning(*snapshots).collect()
    assert {r["as_of"] for r in rows} == set(CLOSES[-2:])
    assert len({(r["as_of"], r["customer_id"]) for r in rows}) == len(rows)
    assert not {r["customer_id"] for r in rows} & {"0", None}
    for r in rows:
        assert 0 <= r["score"] <= 1 and (r["turned_overdue"] is None) == (r["as_of"] == CLOSES[-1])
        if r["as_of"] == CLOSES[-2]:
            assert int(r["customer_id"]) % 12 != 6  # behind at this close, so no early warning
            assert r["turned_overdue"] == (int(r["customer_id"]) % 12 == 3)
    turned = [r["score"] for r in rows if r["turned_overdue"]]
    others = [r["score"] for r in rows if r["turned_overdue"] is False]
    assert min(turned) > sorted(others)[len(others) // 2]


def test_scores_use_nothing_that_came_later(snapshots):
    def archived(rows):
        return {r["customer_id"]: r["score"] for r in rows.collect() if r["as_of"] == CLOSES[-2]}

    limits, loans, overdue = snapshots
    later = loans.where(f"close_date < '{CLOSES[-1]}'").union(loans.where(f"close_date = '{CLOSES[-1]}' AND customer = '001'"))
    before, after = archived(overdue_early_warning(limits, loans, overdue)), archived(overdue_early_warning(limits, later, overdue.where(f"close_date < '{CLOSES[-1]}'")))
    assert before.keys() == after.keys() and all(abs(before[k] - after[k]) < 1e-9 for k in before)


def test_without_earlier_closes_there_is_no_score(snapshots):
    limits, loans, overdue = snapshots
    only = f"close_date = '{CLOSES[0]}'"
    rows = overdue_early_warning(limits, loans.where(only), overdue.where(only)).collect()
    assert rows and all(r["score"] is None and r["turned_overdue"] is None for r in rows)
    assert overdue_early_warning(limits, loans.where("false"), overdue).isEmpty()
