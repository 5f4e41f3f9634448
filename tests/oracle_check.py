"""Run a query in Spark and its reference SQL in DuckDB over the same Parquet tables and
compare the results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

from limitledger.plans import jobs
from limitledger.plans.oracles import oracle_queries
from limitledger.sources.extracts import ARCHIVES, EXTRACTS


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return format(value.quantize(Decimal("0.0001")), "f")
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, int):
        return format(Decimal(value).quantize(Decimal("0.0001")), "f")
    if isinstance(value, dt.datetime):
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in (*EXTRACTS, *ARCHIVES):
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def compare(spark, name: str, data_dir: str) -> tuple[bool, str]:
    sql = oracle_queries()[name]
    df = getattr(jobs, name)(spark, data_dir)
    spark_cols = df.columns
    spark_rows = [tuple(r) for r in df.collect()]
    cols, rows = duckdb_rows(sql, data_dir)
    if [c.lower() for c in cols] != [c.lower() for c in spark_cols]:
        return False, f"columns differ: spark {spark_cols} sql {cols}"
    return rows_agree(spark_rows, rows)


def rows_agree(spark_rows: list[tuple], rows: list[tuple]) -> tuple[bool, str]:
    """Compare two row lists as multisets after normalising numbers and dates."""
    a = Counter(tuple(_norm(v) for v in r) for r in spark_rows)
    b = Counter(tuple(_norm(v) for v in r) for r in rows)
    if a == b:
        return True, f"{len(spark_rows)} rows agree"
    only_spark = list((a - b).elements())[:5]
    only_sql = list((b - a).elements())[:5]
    return False, f"{sum((a - b).values())} rows only in spark e.g. {only_spark}; {sum((b - a).values())} only in sql e.g. {only_sql}"
