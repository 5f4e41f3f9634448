"""Per-batch snapshots behind the streaming sinks."""

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from limitledger.sources.extracts import EXTRACTS, extract_schema
from limitledger.streaming.funded import funded_row_stream, start_funded_exposure, start_limit_breaches
from limitledger.streaming.loans import read_loans_by_statement_date, start_loan_dedup, start_loans_by_statement_date
from limitledger.streaming.logs import advance_snapshot
from limitledger.streaming.sources import every_distinct_loan, stream_extract

SCHEMA = "customer_id string, class string, total long"


def _state(df):
    return sorted((tuple(r) for r in df.select("customer_id", "class", "total").collect()), key=repr)


def test_snapshot_replaces_changed_keys_and_replays_idempotently(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="limitledger-snap-"), "groups")
    keys = ["customer_id", "class"]
    first = spark.createDataFrame([("c1", "revolving", 10), ("c2", "revolving", 5), (None, "revolving", 1)], SCHEMA)
    assert _state(advance_snapshot(first, path, 0, keys)) == sorted(
        [("c1", "revolving", 10), ("c2", "revolving", 5), (None, "revolving", 1)], key=repr
    )
    # The second batch changes c1 and the null customer and adds a class for c2.
    second = spark.createDataFrame([("c1", "revolving", 12), (None, "revolving", 3), ("c2", "non_revolving", 7)], SCHEMA)
    expected = sorted(
        [("c1", "revolving", 12), ("c2", "revolving", 5), ("c2", "non_revolving", 7), (None, "revolving", 3)], key=repr
    )
    assert _state(advance_snapshot(second, path, 1, keys)) == expected
    # A replay of the same batch after a failure leaves the same state.
    assert _state(advance_snapshot(second, path, 1, keys)) == expected
    third = spark.createDataFrame([], SCHEMA)
    assert _state(advance_snapshot(third, path, 2, keys)) == expected


def test_missing_snapshot_is_an_error(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="limitledger-snap-"), "groups")
    changes = spark.createDataFrame([("c1", "revolving", 1)], SCHEMA)
    with pytest.raises(AnalysisException):
        advance_snapshot(changes, path, 3, ["customer_id", "class"])


def test_late_loans_survive_a_mistyped_future_date(spark):
    folder = tempfile.mkdtemp(prefix="limitledger-loans-")
    columns = EXTRACTS["loan_extract"].columns
    query = None
    for turn, date in enumerate(["04/29/2062", "03/29/2026"]):  # made-up loans
        values = {"txn_date": date, "customer": f"100{turn}", "ld_id": f"LD{turn}", "amount_lcy": "100", "limit_refference": "7000.01"}
        row = spark.createDataFrame([tuple(values.get(c) for c in columns)], extract_schema("loan_extract"))
        row.write.mode("append").parquet(f"{folder}/in")
        query = (
            every_distinct_loan(stream_extract(spark, f"{folder}/in", "loan_extract"))
            .writeStream.option("checkpointLocation", f"{folder}/state").trigger(availableNow=True)
            .format("parquet").start(f"{folder}/out")
        )
        query.awaitTermination()
    assert {r["customer_id"] for r in spark.read.parquet(f"{folder}/out").collect()} == {"1000", "1001"}


def test_date_totals_count_late_loans_after_a_mistyped_future_date(spark):
    folder = tempfile.mkdtemp(prefix="limitledger-dates-")
    columns = EXTRACTS["loan_extract"].columns
    for turn, date in enumerate(["03/29/2026", "04/29/2062", "03/29/2026", "03/01/2026"]):  # made-up loans
        values = {"txn_date": date, "customer": f"100{turn}", "ld_id": f"LD{turn}", "amount_lcy": "100", "limit_refference": "7000.01"}
        row = spark.createDataFrame([tuple(values.get(c) for c in columns)], extract_schema("loan_extract"))
        row.union(row).write.mode("append").parquet(f"{folder}/in")
        loans = stream_extract(spark, f"{folder}/in", "loan_extract")
        start_loans_by_statement_date(loans, f"{folder}/out", f"{folder}/state").awaitTermination()
    found = {str(r["statement_date"]): (r["rows"], r["contracts"], int(r["amount"])) for r in read_loans_by_statement_date(spark, f"{folder}/out").collect()}
    assert found == {"2026-03-01": (1, 1, 100), "2026-03-29": (2, 2, 200), "2062-04-29": (1, 1, 100)}


def test_streams_keep_their_state_on_disk(spark):
    """The state grows with the loans, so it must not lie in the heap; the session's setting stays."""
    folder = tempfile.mkdtemp(prefix="limitledger-state-")
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    columns = EXTRACTS["loan_extract"].columns
    values = {"txn_date": "04/29/2026", "customer": "1000", "ld_id": "LD1", "amount_lcy": "100"}  # a made-up loan
    spark.createDataFrame([tuple(values.get(c) for c in columns)], extract_schema("loan_extract")).write.parquet(f"{folder}/in")
    loans = stream_extract(spark, f"{folder}/in", "loan_extract")
    other = {name: stream_extract(spark, f"{folder}/in", name) for name in ("overdraft_extract", "overdue_extract", "card_extract")}
    summary = "customer_id string, revolving_limit decimal(24,4), non_revolving_limit decimal(24,4)"
    spark.createDataFrame([], summary).write.parquet(f"{folder}/summary")
    rows = funded_row_stream(loans, *other.values())
    for query in (
        start_loan_dedup(loans, f"{folder}/rows", f"{folder}/state-rows"),
        start_loans_by_statement_date(loans, f"{folder}/dates", f"{folder}/state-dates"),
        start_funded_exposure(rows, f"{folder}/funded", f"{folder}/state-funded"),
        start_limit_breaches(rows, f"{folder}/summary", f"{folder}/breaches", f"{folder}/state-breaches"),
    ):
        query.awaitTermination()
        stores = [store for batch in query.recentProgress for store in batch["stateOperators"]]
        assert stores and all("rocksdbPutCount" in store["customMetrics"] for store in stores)
    assert spark.conf.get(provider) == before
